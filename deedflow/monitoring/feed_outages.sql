WITH moments AS (
    SELECT time_stamp AS silent_from, lead(time_stamp) OVER (ORDER BY time_stamp) AS silent_until,
           sum(count(*)) OVER (ORDER BY time_stamp) AS so_far
    FROM houses WHERE time_stamp IS NOT NULL GROUP BY time_stamp
)
SELECT silent_from, silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds,
       (so_far - lag(so_far, 1, 0) OVER (ORDER BY silent_from))::BIGINT AS rows_before
FROM moments
WHERE epoch_us(silent_until) - epoch_us(silent_from) > 300000000
