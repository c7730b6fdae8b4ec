SELECT movie_id, any_value(title) AS title, count(*) AS n, avg(rating) AS mean_rating
FROM rated GROUP BY movie_id
