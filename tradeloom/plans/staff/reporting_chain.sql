WITH RECURSIVE chain AS (
    SELECT staff_id, staff_id AS root_id, []::BIGINT[] AS managers
    FROM staff
    WHERE manager_id IS NULL OR manager_id NOT IN (SELECT staff_id FROM staff)
    UNION ALL
    SELECT s.staff_id, root_id, list_append(managers, s.manager_id)
    FROM staff s JOIN chain ON s.manager_id = chain.staff_id
), below AS (
    SELECT staff_id, count(*) AS people FROM (SELECT unnest(managers) AS staff_id FROM chain) GROUP BY ALL
)
SELECT staff_id, root_id, len(managers)::INT AS depth, if(root_id IS NULL, NULL, coalesce(people, 0)) AS reports
FROM staff LEFT JOIN chain USING (staff_id) LEFT JOIN below USING (staff_id)
