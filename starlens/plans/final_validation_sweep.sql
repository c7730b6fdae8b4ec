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
  FROM dv_pred GROUP BY "lambda")
SELECT "lambda", rmse,
       coalesce("lambda" = (SELECT "lambda" FROM dv_curve WHERE rmse IS NOT NULL ORDER BY rmse, "lambda" LIMIT 1), false) AS is_best
FROM dv_curve
