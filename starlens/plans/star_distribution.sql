SELECT rating, count(*) AS n FROM clean GROUP BY rating
