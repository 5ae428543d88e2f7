SELECT staff_id, salary,
       (date_diff('month', hired_on, DATE '2019-11-20') // 12)::INT AS service_years,
       CASE WHEN service_years <= 3 THEN 12
            WHEN service_years IN (4, 5) THEN 15
            WHEN service_years BETWEEN 6 AND 9 THEN 20
            WHEN service_years >= 10 THEN 5 END AS raise_pct,
       salary + salary * raise_pct // 100 AS new_salary
FROM staff
