mu AS (SELECT avg(rating) AS mu FROM clean),
bi AS (SELECT c.movie_id, sum(c.rating - mu.mu) / count(*) AS b_i FROM clean c, mu GROUP BY c.movie_id),
bu AS (SELECT c.user_id, sum(c.rating - mu.mu - e.b_i) / count(*) AS b_u
       FROM clean c JOIN bi e ON c.movie_id = e.movie_id, mu GROUP BY c.user_id),
scored AS (
  SELECT v.file_name, v.rating, mu.mu + e.b_i + u.b_u AS pred
  FROM valid_lines v CROSS JOIN mu LEFT JOIN bi e ON v.movie_id = e.movie_id LEFT JOIN bu u ON v.user_id = u.user_id)
SELECT file_name, count(pred) AS n_scored, count(*) - count(pred) AS n_cold,
       CASE WHEN count(pred) > 0 THEN sqrt(sum((rating - pred) * (rating - pred)) / count(pred)) END AS rmse
FROM scored GROUP BY file_name
