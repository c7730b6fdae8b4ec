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
  FROM tm_pred GROUP BY "lambda")
SELECT "lambda", rmse FROM tm_curve
