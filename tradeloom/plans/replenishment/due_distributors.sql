SELECT *
FROM (
    SELECT distributor_id,
           distributor_id IN (SELECT distributor_id FROM {{latest_demand}}) AS has_demand,
           distributor_id IN (
               SELECT distributor_id FROM plan_inputs WHERE kind = 'override' AND (avg_daily_qty > 0 OR safety_days > 0)
           ) AS has_override
    FROM distributors
    WHERE active = 'Y' AND planning_enabled = 'Y' AND list_contains(order_dates, DATE '2019-11-20')
)
WHERE has_demand OR has_override
