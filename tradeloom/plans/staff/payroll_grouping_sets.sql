SELECT CASE WHEN grouping(department) = 0 AND grouping(gender) = 0 THEN 'both'
            WHEN grouping(department) = 0 THEN 'department'
            WHEN grouping(gender) = 0 THEN 'gender'
            ELSE 'total' END AS grouping_name,
       department, gender,
       count(*) AS head_count,
       count(salary) AS paid_count,
       sum(salary)::BIGINT AS total_salary,
       min(salary) AS min_salary,
       max(salary) AS max_salary,
       total_salary // nullif(paid_count, 0) AS avg_salary
FROM {{payroll}}
GROUP BY CUBE (department, gender)
HAVING count(*) > 0
