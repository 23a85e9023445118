SELECT
    customer_id,
    array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(name, ' '), ' ')], ' ') AS name,
    upper(trim(country, ' ')) AS country,
    lower(trim(email, ' ')) AS email,
    source_file,
    loaded_at
FROM raw_customers
WHERE customer_id IS NOT NULL AND email IS NOT NULL
