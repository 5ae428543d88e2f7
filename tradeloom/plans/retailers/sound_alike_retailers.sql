WITH stored AS (
    SELECT retailer_id, distributor_id, sound_code FROM retailers JOIN {{name_sound_codes}} USING (retailer_name)
), incoming AS (
    SELECT DISTINCT change_id, retailer_id, distributor_id, sound_code
    FROM retailer_feed JOIN {{name_sound_codes}} USING (retailer_name)
)
SELECT change_id, i.retailer_id, i.sound_code,
       count(other.retailer_id) AS match_count,
       min(other.retailer_id) AS first_match_id,
       (4 - hamming(i.sound_code, own.sound_code))::INT AS own_score
FROM incoming i
LEFT JOIN stored own ON own.retailer_id = i.retailer_id
LEFT JOIN stored other
    ON other.distributor_id = i.distributor_id AND other.sound_code = i.sound_code
    AND other.retailer_id <> i.retailer_id
GROUP BY ALL
