SELECT sku_id, date_trunc('month', doc_date)::DATE AS month_start,
       sum(gross) FILTER (lower(rtrim(channel, ' ')) = 'general') AS general,
       sum(gross) FILTER (lower(rtrim(channel, ' ')) = 'modern') AS modern,
       sum(gross) FILTER (lower(rtrim(channel, ' ')) = 'pharmacy') AS pharmacy
FROM trade_lines LEFT JOIN distributors USING (distributor_id)
WHERE kind = 'sale'
GROUP BY ALL
