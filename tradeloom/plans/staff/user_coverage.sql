WITH codes AS (
    SELECT DISTINCT staff_id, entry.hier_level, entry.hier_code,
           if(lower(rtrim(deleted, ' ')) <> 'y', 'Active', 'InActive') AS user_status
    FROM (SELECT *, unnest(geo_mappings) AS entry FROM staff)
    WHERE entry.hier_type = 1
), resolved AS (
    SELECT *, coalesce(
        (SELECT min(distributor_id) FROM distributors WHERE zone_code = hier_code AND hier_level > 0),
        (SELECT min(distributor_id) FROM distributors WHERE region_code = hier_code AND hier_level > 0),
        (SELECT min(distributor_id) FROM distributors WHERE territory_code = hier_code)
    ) AS distributor_id
    FROM codes
)
SELECT resolved.*, region_code, zone_code, territory_code FROM resolved JOIN distributors USING (distributor_id)
