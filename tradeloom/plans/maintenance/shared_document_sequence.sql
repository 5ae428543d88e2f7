SELECT *, 101 - seq_no AS down_no, (100 + (seq_no - 1) % 6 * 10)::INT AS cycle_no
FROM (
    SELECT source_table, distributor_id, doc_no,
           row_number() OVER (ORDER BY min(created_at), source_table, distributor_id, doc_no) AS seq_no
    FROM (
        SELECT 'trade_lines' AS source_table, distributor_id, doc_no, created_at FROM trade_lines
        UNION ALL
        SELECT 'billing_lines', distributor_id, doc_no, created_at FROM billing_lines
    )
    GROUP BY source_table, distributor_id, doc_no
)
