SELECT row_no, ((row_no + 9) // 10)::INT AS page_no, distributor_id, doc_no, invoice_date, gross
FROM (
    SELECT *, row_number() OVER (ORDER BY gross DESC NULLS LAST, invoice_date DESC, distributor_id, doc_no) AS row_no
    FROM {{sales_invoices}}
)
WHERE page_no IN (1, 10, 1000)
