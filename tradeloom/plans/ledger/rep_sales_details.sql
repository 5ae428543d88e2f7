SELECT rep_id, distributor_id, week_start, sum(amount) AS total_sales
FROM {{ledger_entries}}
JOIN (SELECT DISTINCT distributor_id, rep_id FROM retailers WHERE rep_id <> 0) USING (distributor_id)
WHERE sale_flag = 'IS'
GROUP BY ALL
