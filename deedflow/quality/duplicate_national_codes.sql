WITH registered AS (
    SELECT national_code, count(*) AS holders, min(id) AS person_id FROM persons GROUP BY ALL
),
waiting AS (
    SELECT national_code, count(DISTINCT (batch_id, row_no)) AS holders,
           count(DISTINCT batch_id) AS batches
    FROM person_batches GROUP BY ALL
)
SELECT national_code, coalesce(registered.holders, 0) AS registered_rows,
       coalesce(waiting.holders, 0) AS waiting_rows, coalesce(batches, 0) AS waiting_batches,
       person_id
FROM registered FULL JOIN waiting USING (national_code)
WHERE national_code IS NOT NULL AND registered_rows + waiting_rows > 1
