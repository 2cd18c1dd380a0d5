SELECT country, count(*) AS observations FROM $silver GROUP BY country
