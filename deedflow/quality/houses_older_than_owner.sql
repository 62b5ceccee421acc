SELECT houses.id, owner_id, houses.time_stamp, persons.time_stamp AS registered_at,
       (epoch_us(persons.time_stamp) - epoch_us(houses.time_stamp)) // 1000000 AS early_seconds
FROM houses JOIN persons ON persons.id = owner_id
WHERE houses.time_stamp < persons.time_stamp
