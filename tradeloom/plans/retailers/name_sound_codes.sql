WITH spelt AS (
    SELECT retailer_name, upper(regexp_replace(retailer_name, '[^A-Za-z]', '', 'g')) AS letters
    FROM (SELECT retailer_name FROM retailers UNION SELECT retailer_name FROM retailer_feed)
    WHERE letters <> ''
), sounded AS (
    -- One digit per letter, with 0 for vowels. After the first letter, H and W are dropped.
    SELECT *, string_split(translate(
        letters[1] || translate(letters[2:], 'HW', ''), 'BFPVCGJKQSXZDTLMNRAEIOUYHW', '11112222222233455600000000'
    ), '') AS digits
    FROM spelt
)
SELECT retailer_name,
       left(concat(
           letters[1],
           array_to_string(list_filter(digits, lambda digit, i: i > 1 AND digit <> '0' AND digit <> digits[i - 1]), ''),
           '000'
       ), 4) AS sound_code
FROM sounded
