r AS (SELECT user_id, movie_id, rating, rated_at FROM ratings)
SELECT 'null_movie_id' AS issue, count(*) FILTER (WHERE movie_id IS NULL) AS n FROM r
UNION ALL SELECT 'null_rating', count(*) FILTER (WHERE rating IS NULL) FROM r
UNION ALL SELECT 'null_rated_at', count(*) FILTER (WHERE rated_at IS NULL) FROM r
UNION ALL SELECT 'zero_rated_at', count(*) FILTER (WHERE rated_at = 0) FROM r
UNION ALL SELECT 'off_scale', count(*) FILTER (
    WHERE rating IS NOT NULL AND NOT (rating >= 0.5 AND rating <= 5 AND rating * 2 = floor(rating * 2))) FROM r
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * FROM r))
UNION ALL SELECT 'repeated_pair', (SELECT count(*) FROM r WHERE movie_id IS NOT NULL)
    - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM r WHERE movie_id IS NOT NULL))
UNION ALL SELECT 'unknown_movie', count(*) FROM r
    WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)
