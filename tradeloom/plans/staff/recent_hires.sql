SELECT s.staff_id, coalesce(s.first_name, s.middle_name, s.last_name) AS display_name, s.hired_on, s.manager_id,
       date_diff('month', s.hired_on, DATE '2019-11-20')::INT AS months_since,
       (DATE '2019-11-20' - s.hired_on)::INT AS days_since,
       coalesce(m.first_name, m.middle_name, m.last_name) AS manager_name
FROM staff s LEFT JOIN staff m ON m.staff_id = s.manager_id
WHERE s.hired_on BETWEEN DATE '2018-11-01' AND DATE '2019-11-20'
