WITH identical AS (SELECT * FROM houses_in_target_form INTERSECT SELECT * FROM loaded_houses),
stored AS (SELECT id, count(*) AS copies FROM loaded_houses GROUP BY id)
SELECT expected.*,
       CASE WHEN copies IS NULL THEN 'inserted'
            WHEN copies = 1 AND id IN (SELECT id FROM identical) THEN 'unchanged'
            ELSE 'updated' END AS action
FROM houses_in_target_form expected LEFT JOIN stored USING (id)
UNION ALL
SELECT *, 'kept' FROM loaded_houses
WHERE id IN (SELECT id FROM houses EXCEPT SELECT id FROM loadable_houses)
