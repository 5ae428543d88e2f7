SELECT *
FROM (
    SELECT line_id,
           unnest(['scheme_disc', 'special_disc', 'db_disc', 'cash_disc']) AS discount_name,
           distributor_id,
           unnest([scheme_disc, special_disc, db_disc, cash_disc]) AS amount
    FROM trade_lines
    WHERE kind = 'sale'
)
WHERE amount IS NOT NULL
