SELECT * REPLACE (lower(rtrim(department, ' ')) AS department, lower(rtrim(gender, ' ')) AS gender) FROM staff
