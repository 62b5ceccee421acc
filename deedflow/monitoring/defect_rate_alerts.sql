WITH hours AS (
    SELECT date_trunc('hour', time_stamp) AS hour_start, count(*) AS row_count,
           count(*) - count(owner_id) AS no_owner_rows
    FROM houses WHERE time_stamp IS NOT NULL GROUP BY hour_start
)
SELECT *, coalesce(sum(row_count) OVER day_before, 0)::BIGINT AS base_rows,
       coalesce(sum(no_owner_rows) OVER day_before, 0)::BIGINT AS base_no_owner_rows,
       row_count >= 100 AND base_rows >= 100
           AND 2 * no_owner_rows * base_rows > 3 * base_no_owner_rows * row_count AS alert
FROM hours
WINDOW day_before AS (
    ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
