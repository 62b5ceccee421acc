SELECT id, count(*) FILTER (is_later) AS removed_rows,
       min(written_at) FILTER (is_later) AS first_written,
       max(written_at) FILTER (is_later) AS last_written,
       count(*) FILTER (NOT is_later) AS kept_rows
FROM (SELECT *, written_at > TIMESTAMP '2026-01-05' AS is_later FROM loaded_house_files)
GROUP BY id HAVING bool_or(is_later)
