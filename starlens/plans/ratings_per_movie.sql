SELECT movie_id, count(*) AS n FROM clean GROUP BY movie_id
