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
  FROM tt_pred GROUP BY "lambda")
SELECT (SELECT "lambda" FROM tt_curve WHERE rmse IS NOT NULL ORDER BY rmse, "lambda" LIMIT 1) AS "lambda",
       (SELECT min(rmse) FROM tt_curve) AS rmse
