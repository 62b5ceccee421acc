SELECT person_id, full_name, count(id) AS house_count, coalesce(sum(area), 0)::BIGINT AS total_area,
       coalesce(sum(house_price), 0)::DECIMAL(38, 0) AS total_price, max(time_stamp) AS last_added,
       rank() OVER (ORDER BY total_price DESC) AS price_rank
FROM owner_names LEFT JOIN complete_houses ON owner_id = person_id
GROUP BY person_id, full_name
