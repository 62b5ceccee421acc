-- DuckDB's lower() lacks the special rules for the dotted capital I and the final sigma, and its
-- levenshtein() counts bytes, so both are spelled out.
WITH named AS (
    SELECT id, birthday,
           lower(regexp_replace(
               replace(nullif(trim(f_name, ' '), '') || ' ' || nullif(trim(l_name, ' '), ''),
                       'İ', 'i' || chr(775)),
               '(\pL)Σ($|\PL)', '\1ς\2', 'g')) AS name
    FROM persons
)
SELECT a.id AS id_a, b.id AS id_b, a.birthday, (a.name <> b.name)::INTEGER AS distance
FROM named a JOIN named b ON a.birthday = b.birthday AND a.id < b.id
WHERE a.name = b.name OR list_bool_or([
    left(a.name, i) = left(b.name, i) AND (
        substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
        OR substr(a.name, i + 1) = substr(b.name, i + 2)
    ) FOR i IN range(length(a.name) + 1)
])
