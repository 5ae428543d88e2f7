SELECT retailer_id,
       upper(trim(retailer_name, ' ')) AS clean_name,
       length(rtrim(retailer_name, ' '))::INT AS name_length,
       (2 * length(regexp_replace(retailer_name, '[\x{10000}-\x{10FFFF}]', '..', 'g')))::INT AS name_bytes,
       unicode(nullif(retailer_name, '')) AS first_code,
       strpos(lower(retailer_name), 'mart')::INT AS mart_at,
       if(length(retailer_name) <= 128, '[' || replace(retailer_name, ']', ']]') || ']', NULL) AS quoted_name,
       concat_ws('-', email, mobile) AS contact,
       if(length(mobile) >= 4, mobile[:3] || '****' || mobile[8:], NULL) AS masked_mobile,
       reverse(right(mobile, 3)) AS mobile_tail,
       replace(left(address, 35), chr(10), ' ') AS one_line_address,
       lpad(retailer_id::VARCHAR, 20, ' ') AS padded_id
FROM retailers
