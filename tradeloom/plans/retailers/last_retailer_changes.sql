FROM retailer_feed QUALIFY row_number() OVER (PARTITION BY retailer_id ORDER BY created_at DESC, change_id DESC) = 1
