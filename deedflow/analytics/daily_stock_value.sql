WITH calendar AS (
    SELECT unnest(generate_series(min(extracted_at)::DATE, max(extracted_at)::DATE,
                                  INTERVAL 1 DAY))::DATE AS day
    FROM house_extracts
),
states AS (
    SELECT day, owner_id, house_price FROM calendar JOIN house_extracts ON extracted_at::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY extracted_at DESC) = 1
)
SELECT day, count(*) AS house_count, count(owner_id) AS owned_houses,
       coalesce(sum(house_price), 0)::DECIMAL(38, 0) AS total_price
FROM states
GROUP BY day
