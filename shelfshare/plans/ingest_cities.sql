SELECT city_id, city_name, province, country_name FROM cities
WHERE city_id IN (SELECT city_id FROM cities GROUP BY city_id HAVING count(*) = 1)
