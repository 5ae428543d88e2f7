SELECT retailer_id, distributor_id, retailer_name, email, mobile, count(*) OVER same_contact AS copies
FROM retailers
WINDOW same_contact AS (
    PARTITION BY lower(rtrim(retailer_name, ' ')), lower(rtrim(email, ' ')), lower(rtrim(mobile, ' '))
)
QUALIFY retailer_id = min(retailer_id) OVER same_contact
