SELECT owner_id AS person_id,
       (row_number() OVER (PARTITION BY owner_id ORDER BY house_price DESC, id))::INTEGER AS rank_no,
       id, area, house_price, full_name AS owner_full_name
FROM complete_houses LEFT JOIN owner_names ON owner_id = person_id
QUALIFY rank_no <= 3
