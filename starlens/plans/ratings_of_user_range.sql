SELECT user_id, movie_id, rating, rated_at FROM clean WHERE user_id BETWEEN 34 AND 38
