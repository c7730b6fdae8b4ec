mu AS (SELECT avg(rating) AS mu FROM train),
bi AS (SELECT t.movie_id, sum(t.rating - mu.mu) / count(*) AS b_i FROM train t, mu GROUP BY t.movie_id),
bu AS (SELECT t.user_id, sum(t.rating - mu.mu - e.b_i) / count(*) AS b_u
       FROM train t JOIN bi e ON t.movie_id = e.movie_id, mu GROUP BY t.user_id),
activity AS (SELECT user_id, count(*) AS n_u FROM train GROUP BY user_id),
b AS (SELECT min(log10(n_u)) AS lo, max(log10(n_u)) AS hi FROM activity),
banded AS (
  SELECT s.rating, mu.mu, e.b_i, u.b_u, b.lo, (b.hi - b.lo) / 10 AS w,
         CAST(CASE WHEN b.hi = b.lo THEN 0
              ELSE least(floor(round((log10(a.n_u) - b.lo) / (b.hi - b.lo) * 10, 9)), 9) END AS INTEGER) AS band
  FROM test s JOIN activity a ON s.user_id = a.user_id
  LEFT JOIN bi e ON s.movie_id = e.movie_id LEFT JOIN bu u ON s.user_id = u.user_id, mu, b),
scored AS (
  SELECT band, lo, w, 'mean' AS model, rating, mu AS pred FROM banded
  UNION ALL SELECT band, lo, w, 'movie', rating, mu + b_i FROM banded
  UNION ALL SELECT band, lo, w, 'movie_user', rating, mu + b_i + b_u FROM banded)
SELECT band, pow(10, lo + band * w) AS lo_ratings, pow(10, lo + (band + 1) * w) AS hi_ratings,
       model, count(*) AS n, sqrt(avg((rating - pred) * (rating - pred))) AS rmse
FROM scored GROUP BY band, lo, w, model
