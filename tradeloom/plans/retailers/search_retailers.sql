WITH folded AS (
    SELECT *, lower(rtrim(retailer_name, ' ')) AS name, lower(rtrim(category, ' ')) AS kind FROM retailers
)
SELECT search_no, retailer_id, retailer_name, category
FROM (
    SELECT *, 1 AS search_no FROM folded WHERE name LIKE 'r%'
    UNION ALL SELECT *, 2 FROM folded WHERE name LIKE '_i%' AND kind IN ('chemist', 'kiosk') AND status = 1
    UNION ALL SELECT *, 3 FROM folded
        WHERE regexp_matches(name, '[0-9][^a-z]') AND created_at::DATE BETWEEN DATE '2016-07-01' AND DATE '2018-06-30'
    UNION ALL SELECT *, 4 FROM folded WHERE trim(email, ' ') <> '' AND kind NOT IN ('grocer', 'chemist')
    UNION ALL SELECT *, 5 FROM folded WHERE name = 'x'' or ''1''=''1'
    UNION ALL SELECT *, 6 FROM folded
)
