WITH open_lines AS (
    SELECT *, amount IS NULL OR batch_id IS NULL
              OR distributor_id NOT IN (SELECT distributor_id FROM distributors) AS bad
    FROM claim_lines
    WHERE journal_generated IS DISTINCT FROM 'Y'
), attempts AS (
    SELECT 1 AS attempt, NOT EXISTS (FROM open_lines WHERE bad) AS committed, * FROM distributors
    UNION ALL
    SELECT 2, true, * FROM distributors
)
SELECT attempt, distributor_id, committed,
       a.outstanding - coalesce(sum(amount) FILTER (committed AND NOT bad), 0) AS outstanding,
       count(activity_id) FILTER (bad OR NOT committed) AS open_lines
FROM attempts a LEFT JOIN open_lines USING (distributor_id)
GROUP BY attempt, distributor_id, committed, a.outstanding
