WITH fields AS (
    SELECT record_id, list_transform(string_split(payload, '|'), lambda part: nullif(trim(part, ' '), '')) AS f,
           list_transform(f, lambda x: if(regexp_full_match(x, '[+-]?[0-9]+'), try_cast(x AS INTEGER), NULL)) AS n
    FROM inbox_records WHERE feed = 'job'
), checked AS (
    SELECT *, if(n[4] BETWEEN 10101 AND 99991231, try_strptime(lpad(n[4]::TEXT, 8, '0'), '%Y%m%d'), NULL) AS run_day,
           CASE WHEN len(f) IS DISTINCT FROM 6 THEN 'layout'
                WHEN list_count(f[2:5]) <> list_count(n[2:5]) THEN 'number'
                WHEN n[4] IS NOT NULL AND run_day IS NULL THEN 'date'
                WHEN n[5] NOT BETWEEN 0 AND 235959 OR n[5] // 100 % 100 > 59 OR n[5] % 100 > 59 THEN 'time'
           END AS fault
    FROM fields
)
SELECT record_id, fault, (SELECT if(count(fault) > 0, 2, 1) FROM checked) AS loaded_in,
       f[1] AS job_name, n[2] AS enabled, n[3] AS step,
       run_day + to_seconds(n[5] // 10000 * 3600 + n[5] // 100 % 100 * 60 + n[5] % 100) AS run_at,
       strftime(run_at, '%Y-%m-%d %H:%M:%S') AS run_text, f[6] AS outcome
FROM checked WHERE fault IS NULL
UNION ALL BY NAME
SELECT record_id, fault FROM checked WHERE fault IS NOT NULL
