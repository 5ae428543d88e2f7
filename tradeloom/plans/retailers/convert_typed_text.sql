SELECT retailer_id,
       CASE WHEN credit = '' THEN 0 WHEN regexp_full_match(credit, '[+-]?\d+') THEN try_cast(credit AS INT) END
           AS credit_int,
       CASE WHEN regexp_matches(opened, '^0000|/0000$') THEN NULL
            WHEN regexp_full_match(opened, '\d{4}-\d\d-\d\d') THEN try_strptime(opened, '%Y-%m-%d')
            WHEN regexp_full_match(opened, '\d{8}') THEN try_strptime(opened, '%Y%m%d')
            WHEN regexp_full_match(opened, '\d\d?/\d\d?/\d{4}') THEN try_strptime(opened, '%m/%d/%Y')
            WHEN regexp_full_match(opened, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(opened, '%Y-%m-%d %H:%M:%S')
       END AS opened_at,
       coalesce(year(opened_at) BETWEEN 1753 AND 9999, false) AS is_date,
       coalesce(opened_at::DATE BETWEEN DATE '1900-01-01' AND DATE '2079-06-06', false) AS fits_small
FROM (SELECT retailer_id, trim(credit_limit, ' ') AS credit, trim(opened_on, ' ') AS opened FROM retailers)
