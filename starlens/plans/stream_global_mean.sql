SELECT count(*) AS n, avg(rating) AS mean_rating
FROM ratings WHERE movie_id IS NOT NULL AND rating >= 0.5 AND rating <= 5
