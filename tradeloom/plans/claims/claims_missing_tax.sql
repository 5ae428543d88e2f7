SELECT activity_id, claim_id, distributor_id, amount, tax_code,
       state_tax_rate + central_tax_rate + interstate_tax_rate IS NULL AS missing_rate,
       lower(rtrim(tax_code, ' ')) IS NOT DISTINCT FROM 'null' AS placeholder_code,
       state_code AS from_state,
       plant_state AS to_state
FROM claim_lines LEFT JOIN distributors USING (distributor_id)
WHERE (claim_year > 2017 OR claim_year = 2017 AND claim_month >= 7) AND (missing_rate OR placeholder_code)
