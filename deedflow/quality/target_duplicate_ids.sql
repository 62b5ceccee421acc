SELECT id, count(*) AS copies, count(DISTINCT loaded_houses) AS versions
FROM loaded_houses
GROUP BY id
HAVING count(*) > 1
