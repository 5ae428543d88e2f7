WITH runs AS (
    SELECT record_id, lower(rtrim(field[1], ' ')) AS job_name, field[6] AS outcome,
           try_strptime(field[4] || lpad(field[5], 6, '0'), '%Y%m%d%H%M%S') AS run_at
    FROM (SELECT record_id, string_split(payload, '|') AS field FROM inbox_records WHERE feed = 'job')
    WHERE len(field) = 6 AND field[2] = '1' AND regexp_full_match(field[4], '\d{8}') AND field[4] NOT LIKE '0000%'
      AND regexp_full_match(field[5], '\d{1,6}') AND run_at IS NOT NULL
), daily AS (
    SELECT job_name, run_at::DATE AS run_date, count(*) AS run_count,
           count(*) FILTER (outcome = 'failed') AS failed_count,
           min(run_at) AS first_run_at, max(run_at) AS last_run_at,
           last(outcome ORDER BY run_at, record_id) AS last_outcome
    FROM runs
    GROUP BY ALL
)
SELECT *,
       (
           SELECT max(run_at) FROM runs r
           WHERE r.job_name = daily.job_name AND outcome = 'ok' AND run_at::DATE <= run_date
       ) AS last_ok_at
FROM daily
