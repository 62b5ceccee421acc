WITH current_versions AS (
    SELECT * FROM house_extracts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1
)
SELECT owner_id, count(*) AS house_count,
       coalesce(sum(house_price), 0)::DECIMAL(38, 0) AS total_price
FROM current_versions
WHERE owner_id IS NOT NULL
GROUP BY owner_id
