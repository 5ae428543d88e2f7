WITH master AS (
    SELECT lower(rtrim(COLUMNS(['retailer_name', 'email', 'mobile']), ' ')) FROM retailers
), feed AS (
    SELECT lower(rtrim(COLUMNS(['retailer_name', 'email', 'mobile']), ' ')) FROM retailer_feed
)
SELECT *, true AS in_master, true AS in_feed FROM (FROM master INTERSECT FROM feed)
UNION ALL
SELECT *, true, false FROM (FROM master EXCEPT FROM feed)
UNION ALL
SELECT *, false, true FROM (FROM feed EXCEPT FROM master)
