SELECT DISTINCT staff_id, lower(rtrim(held, ' ')) AS role_name, territory_code, claims_territory,
       (SELECT min(zone_code) FROM distributors d WHERE d.territory_code = u.territory_code) AS zone_code,
       coalesce(territory_code <> claims_territory, false) AS territory_mismatch
FROM (SELECT *, unnest(roles) AS held FROM staff) u
WHERE held IS NOT NULL AND lower(rtrim(deleted, ' ')) <> 'y'
