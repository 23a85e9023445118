SELECT * EXCLUDE (loaded_at, id_repeated_that_day)
FROM ${flagged_customers}
WHERE id_repeated OR id_null OR name_null OR email_malformed
