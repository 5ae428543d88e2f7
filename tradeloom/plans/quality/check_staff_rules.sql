SELECT staff_id, 'first_name_not_null' AS rule_name FROM staff WHERE first_name IS NULL
UNION ALL
SELECT staff_id, 'last_name_length' FROM staff WHERE length(rtrim(last_name, ' ')) > 250
UNION ALL
SELECT staff_id, 'salary_positive' FROM staff WHERE salary <= 0
UNION ALL
SELECT staff_id, 'age_at_hire' FROM staff
WHERE year(hired_on) - year(born_on) - (strftime(hired_on, '%m%d') < strftime(born_on, '%m%d'))::INT
      NOT BETWEEN 19 AND 39
UNION ALL
SELECT staff_id, 'gender_known' FROM staff WHERE lower(rtrim(gender, ' ')) NOT IN ('female', 'male', 'other')
