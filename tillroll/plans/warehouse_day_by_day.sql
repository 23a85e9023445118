SELECT DATE '2025-10-01' AS run_date, * FROM (
    WITH landing_files AS (FROM main.landing_files WHERE regexp_matches(file_name, '2025-10-01'))
    FROM ${figures_after_load}
)
UNION ALL
SELECT DATE '2025-10-02', * FROM (
    WITH landing_files AS (FROM main.landing_files WHERE regexp_matches(file_name, '2025-10-0[12]'))
    FROM ${figures_after_load}
)
UNION ALL
SELECT DATE '2025-10-03', * FROM (
    WITH landing_files AS (FROM main.landing_files WHERE regexp_matches(file_name, '2025-10-0[123]'))
    FROM ${figures_after_load}
)
