SELECT DISTINCT * FROM (
    SELECT 'person_batches' AS table_name, batch_id, row_no, 'f_name' AS column_name,
           50 AS max_length, length(f_name)::INTEGER AS actual_length
    FROM person_batches
    UNION ALL
    SELECT 'person_batches', batch_id, row_no, 'l_name', 50, length(l_name)::INTEGER
    FROM person_batches
    UNION ALL
    SELECT 'person_batches', batch_id, row_no, 'national_code', 10, length(national_code)::INTEGER
    FROM person_batches
    UNION ALL
    SELECT 'house_batches', batch_id, row_no, 'year', 4, length(year)::INTEGER FROM house_batches
)
WHERE actual_length > max_length
