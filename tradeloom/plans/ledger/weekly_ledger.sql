SELECT week_start, sale_flag, distributor_id, doc_no, line_date, sku_id, pieces, amount FROM {{ledger_entries}}
