tt_mu AS (SELECT avg(rating) AS mu FROM train),
tt_bi AS (
  SELECT g."lambda", f.movie_id, sum(f.rating - m.mu) / (count(*) + g."lambda") AS b_i
  FROM train f CROSS JOIN tt_mu m CROSS JOIN grid g GROUP BY g."lambda", f.movie_id),
tt_bu AS (
  SELECT e."lambda", f.user_id, sum(f.rating - m.mu - e.b_i) / (count(*) + e."lambda") AS b_u
  FROM train f CROSS JOIN tt_mu m JOIN tt_bi e ON f.movie_id = e.movie_id
  GROUP BY e."lambda", f.user_id),
tt_pred AS (
  SELECT g."lambda", s.rating, m.mu + e.b_i + u.b_u AS pred
  FROM test s CROSS JOIN grid g CROSS JOIN tt_mu m
  LEFT JOIN tt_bi e ON e."lambda" = g."lambda" AND e.movie_id = s.movie_id
  LEFT JOIN tt_bu u ON u."lambda" = g."lambda" AND u.user_id = s.user_id),
tt_curve AS (
  SELECT "lambda",
         CASE WHEN count(*) FILTER (WHERE pred IS NULL) = 0 THEN sqrt(avg((rating - pred) * (rating - pred))) END AS rmse,
         count(*) AS n, count(*) FILTER (WHERE pred IS NULL) AS n_unscored
  FROM tt_pred GROUP BY "lambda"),
tm_mu AS (SELECT avg(rating) AS mu FROM train),
tm_bi AS (
  SELECT g."lambda", f.movie_id, sum(f.rating - m.mu) / (count(*) + g."lambda") AS b_i
  FROM train f CROSS JOIN tm_mu m CROSS JOIN grid g GROUP BY g."lambda", f.movie_id),
tm_pred AS (
  SELECT g."lambda", s.rating, m.mu + e.b_i AS pred
  FROM test s CROSS JOIN grid g CROSS JOIN tm_mu m
  LEFT JOIN tm_bi e ON e."lambda" = g."lambda" AND e.movie_id = s.movie_id
  ),
tm_curve AS (
  SELECT "lambda",
         CASE WHEN count(*) FILTER (WHERE pred IS NULL) = 0 THEN sqrt(avg((rating - pred) * (rating - pred))) END AS rmse,
         count(*) AS n, count(*) FILTER (WHERE pred IS NULL) AS n_unscored
  FROM tm_pred GROUP BY "lambda"),
dv_mu AS (SELECT avg(rating) AS mu FROM dev),
dv_bi AS (
  SELECT g."lambda", f.movie_id, sum(f.rating - m.mu) / (count(*) + g."lambda") AS b_i
  FROM dev f CROSS JOIN dv_mu m CROSS JOIN grid g GROUP BY g."lambda", f.movie_id),
dv_bu AS (
  SELECT e."lambda", f.user_id, sum(f.rating - m.mu - e.b_i) / (count(*) + e."lambda") AS b_u
  FROM dev f CROSS JOIN dv_mu m JOIN dv_bi e ON f.movie_id = e.movie_id
  GROUP BY e."lambda", f.user_id),
dv_pred AS (
  SELECT g."lambda", s.rating, m.mu + e.b_i + u.b_u AS pred
  FROM validation s CROSS JOIN grid g CROSS JOIN dv_mu m
  LEFT JOIN dv_bi e ON e."lambda" = g."lambda" AND e.movie_id = s.movie_id
  LEFT JOIN dv_bu u ON u."lambda" = g."lambda" AND u.user_id = s.user_id),
dv_curve AS (
  SELECT "lambda",
         CASE WHEN count(*) FILTER (WHERE pred IS NULL) = 0 THEN sqrt(avg((rating - pred) * (rating - pred))) END AS rmse,
         count(*) AS n, count(*) FILTER (WHERE pred IS NULL) AS n_unscored
  FROM dv_pred GROUP BY "lambda"),
mean_err AS (
  SELECT sqrt(avg((t.rating - m.mu) * (t.rating - m.mu))) AS rmse
  FROM test t CROSS JOIN (SELECT avg(rating) AS mu FROM train) m),
board AS (
  SELECT 1 AS step, 'Just the average' AS method, 'test' AS eval_set, CAST(NULL AS DOUBLE) AS "lambda", rmse FROM mean_err
  UNION ALL SELECT 2, 'MovieEffectModel', 'test', "lambda", rmse FROM tm_curve WHERE "lambda" = 0
  UNION ALL SELECT 3, 'Movie + User Effects Model', 'test', "lambda", rmse FROM tt_curve WHERE "lambda" = 0
  UNION ALL SELECT 4, 'Regularized Movie Effect Model', 'test', "lambda", rmse FROM tm_curve WHERE "lambda" = 3
  UNION ALL SELECT 5, 'Regularized Movie + User Effect Model', 'test', "lambda", rmse FROM (
      SELECT * FROM tt_curve WHERE rmse IS NOT NULL ORDER BY rmse, "lambda" LIMIT 1)
  UNION ALL SELECT 6, 'Regularized Movie + User Effect Model', 'validation', "lambda", rmse FROM (
      SELECT * FROM dv_curve WHERE rmse IS NOT NULL ORDER BY rmse, "lambda" LIMIT 1))
SELECT CAST(step AS INTEGER) AS step, method, eval_set, "lambda", rmse FROM board WHERE step <= 3 ORDER BY step
