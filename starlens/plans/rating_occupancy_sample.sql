users AS (
  SELECT user_id FROM (SELECT DISTINCT user_id FROM clean)
  ORDER BY md5(concat_ws(':', '1', user_id)), user_id LIMIT 100),
theirs AS (SELECT user_id, movie_id FROM clean WHERE user_id IN (SELECT user_id FROM users)),
picked AS (
  SELECT movie_id FROM (SELECT DISTINCT movie_id FROM theirs)
  ORDER BY md5(concat_ws(':', '1', movie_id)), movie_id LIMIT 100)
SELECT u.user_id, p.movie_id,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM theirs t WHERE t.user_id = u.user_id AND t.movie_id = p.movie_id)
            THEN 1 ELSE 0 END AS INTEGER) AS rated
FROM users u, picked p
