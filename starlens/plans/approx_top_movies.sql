counts AS (SELECT movie_id, count(*) AS n FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT movie_id, n FROM counts
WHERE n >= 0.009 * (SELECT count(*) FROM ratings WHERE movie_id IS NOT NULL)
