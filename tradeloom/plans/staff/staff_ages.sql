WITH lived AS (
    SELECT *, date_diff('month', born_on, DATE '2019-11-20') - (day(born_on) > 20)::INT AS months
    FROM (SELECT * REPLACE (if(born_on <= DATE '2019-11-20', born_on, NULL) AS born_on) FROM staff)
)
SELECT staff_id, coalesce(first_name, middle_name, last_name) AS display_name,
       (months // 12)::INT AS age_years,
       (months % 12)::INT AS age_months,
       (DATE '2019-11-20' - (born_on + to_years(age_years) + to_months(age_months))::DATE)::INT AS age_days,
       age_years || ' years, ' || age_months || ' months and ' || age_days || ' days' AS age_text
FROM lived
