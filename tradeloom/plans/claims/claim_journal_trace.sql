WITH claims AS (
    SELECT claim_id, batch_id, count(*) AS activity_count, count(*) FILTER (journal_generated = 'Y') AS flagged_count,
           sum(coalesce(amount, 0)) AS claimed
    FROM claim_lines
    GROUP BY ALL
), traced AS (
    SELECT claims.*, count(doc_no) AS entry_count, sum(coalesce(subtotal, 0)) AS posted
    FROM claims LEFT JOIN (SELECT DISTINCT * FROM billing_lines WHERE bill_type = 'JE') USING (claim_id, batch_id)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN batch_id IS NULL THEN 'unbatched'
            WHEN entry_count = 0 AND flagged_count = 0 THEN 'pending'
            WHEN entry_count = 0 THEN 'missing'
            WHEN posted = claimed THEN 'matched'
            ELSE 'differs' END AS trace_status
FROM traced
