SELECT staff_id, department, salary,
       count(*) OVER colleagues AS paid_count,
       (sum(salary) OVER colleagues // count(*) OVER colleagues)::BIGINT AS avg_salary,
       min(salary) OVER colleagues AS min_salary,
       max(salary) OVER colleagues AS max_salary,
       rank() OVER (colleagues ORDER BY salary DESC) AS salary_rank,
       (sum(salary) OVER (colleagues ORDER BY salary DESC, staff_id))::BIGINT AS running_payroll
FROM {{payroll}}
WHERE salary IS NOT NULL
WINDOW colleagues AS (PARTITION BY department)
