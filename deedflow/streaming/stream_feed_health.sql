SELECT date_trunc('minute', time_stamp) + to_seconds(second(time_stamp) // 15 * 15) AS window_start,
       count(*) AS source_rows, count(*) - count(owner_id) AS no_owner_rows,
       count(*) FILTER (id NOT IN (SELECT id FROM complete_houses)) AS rejected_rows,
       count(*) FILTER (id IN (SELECT id FROM complete_houses)) AS total_rows
FROM houses
GROUP BY window_start
