WITH trimmed AS (
    SELECT retailer_id, trim(retailer_name, ' ') AS typed FROM retailers
), named AS (
    SELECT retailer_id, nullif(trim(if(typed LIKE '"%"', replace(typed[2:-2], '""', '"'), typed), ' '), '') AS name
    FROM trimmed
)
SELECT retailer_id,
       upper(name)[1] AS initial,
       strpos(regexp_replace(name, '[0-9]', '0'), '0')::INT AS first_digit_at,
       regexp_replace(lower(name), '[ /\\]', '-', 'g') AS slug,
       repeat('=', length(name)) AS underline,
       if(length(name) <= 128, '"' || replace(name, '"', '""') || '"', NULL) AS quoted_name
FROM named
