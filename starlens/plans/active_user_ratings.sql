SELECT user_id, movie_id, rating, rated_at FROM clean
WHERE user_id IN (SELECT user_id FROM clean GROUP BY user_id HAVING count(*) >= 100)
