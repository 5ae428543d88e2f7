WITH parties AS (
    SELECT 'retailers' AS source_table, retailer_id AS source_id, retailer_name AS party_name,
           CASE WHEN regexp_full_match(lower(row_guid), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
                 AND regexp_matches(row_guid, '[^0-]')
                 AND retailer_id = min(retailer_id) OVER (PARTITION BY lower(row_guid))
                THEN lower(row_guid) END AS kept_guid
    FROM retailers
    UNION ALL SELECT 'distributors', distributor_id, distributor_name, NULL FROM distributors
    UNION ALL SELECT 'staff', staff_id, last_name, NULL FROM staff
)
SELECT * EXCLUDE (digest),
       coalesce(kept_guid, concat_ws(
           '-', digest[:8], digest[9:12], '8' || digest[13:15], '8' || digest[16:18], digest[19:30]
       )) AS party_guid
FROM (SELECT *, sha256(source_table || chr(31) || source_id) AS digest FROM parties)
