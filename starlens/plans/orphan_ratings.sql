SELECT user_id, movie_id, rating, rated_at FROM clean
WHERE movie_id NOT IN (SELECT movie_id FROM movies)
