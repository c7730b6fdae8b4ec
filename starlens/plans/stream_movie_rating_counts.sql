SELECT movie_id, count(*) AS n_rows,
       count(*) FILTER (WHERE rating >= 0.5 AND rating <= 5) AS n_valid,
       avg(rating) FILTER (WHERE rating >= 0.5 AND rating <= 5) AS mean_rating
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
