SELECT *, count(*) OVER (PARTITION BY id) AS copies
FROM loaded_houses
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY owner_full_name <> '' DESC, loaded_houses DESC
) = 1
