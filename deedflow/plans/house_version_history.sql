WITH starts AS (
    SELECT * FROM (SELECT DISTINCT id, extracted_at, owner_id, house_price FROM house_extracts)
    WINDOW in_time AS (PARTITION BY id ORDER BY extracted_at)
    QUALIFY row_number() OVER in_time = 1
         OR owner_id IS DISTINCT FROM lag(owner_id) OVER in_time
         OR house_price IS DISTINCT FROM lag(house_price) OVER in_time
)
SELECT id, (row_number() OVER by_start)::INTEGER AS version_no, owner_id, house_price,
       extracted_at AS valid_from, lead(extracted_at) OVER by_start AS valid_to
FROM starts
WINDOW by_start AS (PARTITION BY id ORDER BY extracted_at)
