SELECT
    * EXCLUDE (lags),
    lags[(len(lags) * 50 + 99) // 100] AS p50_lag,
    lags[(len(lags) * 95 + 99) // 100] AS p95_lag,
    lags[(len(lags) * 99 + 99) // 100] AS p99_lag,
    lags[-1] AS max_lag
FROM (
    SELECT
        date_trunc('month', loaded_at)::DATE AS load_month,
        count(*) AS row_count,
        count(*) - count(sale_date) AS undated_rows,
        count(*) FILTER (lag < 0) AS future_rows,
        count(*) FILTER (lag > 0) AS late_rows,
        list(lag ORDER BY lag) FILTER (lag >= 0) AS lags
    FROM (SELECT *, loaded_at::DATE - sale_date AS lag FROM raw_sales)
    GROUP BY 1
)
