WITH paused AS (
    SELECT owner_id, time_stamp, house_price,
           time_stamp > lag(time_stamp) OVER (PARTITION BY owner_id ORDER BY time_stamp)
               + INTERVAL 60 SECONDS AS follows_pause
    FROM houses WHERE owner_id IS NOT NULL AND time_stamp IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY owner_id ORDER BY time_stamp)
               AS session_no
    FROM paused
)
SELECT owner_id, min(time_stamp) AS first_at, max(time_stamp) AS last_at, count(*) AS house_count,
       coalesce(sum(house_price), 0)::DECIMAL(38, 0) AS total_price
FROM numbered
GROUP BY owner_id, session_no
