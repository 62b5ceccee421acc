SELECT own.id, own.house_price, count(other.id) AS comparable_count,
       avg(other.house_price) AS mean_price
FROM complete_houses own
LEFT JOIN complete_houses other
  ON own.year = other.year AND own.floor = other.floor
 AND own.number_of_bedroom = other.number_of_bedroom
 AND own.owner_id <> other.owner_id
 AND other.area BETWEEN own.area::BIGINT - 5 AND own.area::BIGINT + 5
GROUP BY own.id, own.house_price
