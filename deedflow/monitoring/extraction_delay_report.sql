WITH first_reads AS (
    SELECT time_stamp::DATE AS day, epoch_us(extracted_at) - epoch_us(time_stamp) AS micros,
           (micros - (micros % 1000000 + 1000000) % 1000000) // 1000000 AS delay
    FROM house_extracts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at) = 1
)
SELECT day, count(*) AS house_count,
       list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay,
       list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_delay,
       max(delay) AS max_delay, count(*) FILTER (delay > 3600) AS late_houses
FROM first_reads
WHERE day IS NOT NULL
GROUP BY day
