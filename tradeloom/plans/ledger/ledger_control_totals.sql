SELECT week_start, distributor_id, sale_flag, confirmed, sum(amount) AS total, count(sku_id) AS line_count
FROM {{ledger_entries}}
WHERE sale_flag <> 'IR'
GROUP BY ALL
