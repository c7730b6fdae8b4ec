mu AS (SELECT avg(rating) AS mu FROM clean),
eff0 AS (SELECT c.movie_id, sum(c.rating - mu.mu) / count(*) AS b_i, count(*) AS n_i
         FROM clean c, mu GROUP BY c.movie_id),
eff3 AS (SELECT c.movie_id, sum(c.rating - mu.mu) / (count(*) + 3) AS b_i, count(*) AS n_i
         FROM clean c, mu GROUP BY c.movie_id)
, bu AS (
  SELECT c.user_id, sum(c.rating - mu.mu - e.b_i) / count(*) AS b_u
  FROM clean c JOIN eff0 e ON c.movie_id = e.movie_id, mu GROUP BY c.user_id)
SELECT v.line_id, v.user_id, v.movie_id, v.rating, mu.mu + e.b_i + u.b_u AS pred
FROM valid_lines v CROSS JOIN mu LEFT JOIN eff0 e ON v.movie_id = e.movie_id LEFT JOIN bu u ON v.user_id = u.user_id
