SELECT *,
       lag(gross, 1, -1) OVER history AS previous_gross,
       lead(gross, 2, -1) OVER history AS second_next_gross,
       first_value(gross) OVER history AS first_gross,
       last_value(gross) OVER history AS last_gross,
       first_value(gross) OVER (PARTITION BY distributor_id, invoice_date ORDER BY doc_no DESC) AS day_last_gross,
       count(*) OVER history AS invoice_count,
       avg(gross) OVER history AS avg_gross,
       min(gross) OVER history AS min_gross,
       max(gross) OVER history AS max_gross
FROM (SELECT * REPLACE (coalesce(gross, 0) AS gross) FROM {{sales_invoices}})
WINDOW history AS (
    PARTITION BY distributor_id ORDER BY invoice_date, doc_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
