SELECT *, total_rows = new_rows::HUGEINT + old_rows AS adds_up,
       lead(target_ids) OVER (ORDER BY time_stamp, target_ids, new_rows, old_rows, total_rows)
           - target_ids AS growth,
       CASE WHEN growth IS NULL THEN 'unknown'
            WHEN growth = new_rows THEN 'complete'
            WHEN growth = 0 THEN 'nothing_written'
            WHEN growth > 0 AND growth < new_rows THEN 'partial'
            ELSE 'unexplained' END AS outcome
FROM (SELECT DISTINCT * FROM run_history WHERE COLUMNS(*) IS NOT NULL)
