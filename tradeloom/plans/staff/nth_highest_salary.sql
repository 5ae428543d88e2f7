WITH paid AS (FROM {{payroll}} WHERE salary IS NOT NULL)
SELECT scope, staff_id, nth::INT AS nth, department, salary
FROM (
    SELECT *, 'all' AS scope, dense_rank() OVER (ORDER BY salary DESC) AS nth FROM paid
    UNION ALL
    SELECT *, 'department', dense_rank() OVER (PARTITION BY department ORDER BY salary DESC) FROM paid
)
WHERE nth IN (2, 3, 4)
