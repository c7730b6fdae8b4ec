dated AS (SELECT * FROM clean WHERE rated_at BETWEEN 1 AND 253402300799),
mu AS (SELECT avg(rating) AS mu FROM dated),
earlier AS (
  SELECT rating, count(*) OVER w AS n, coalesce(sum(rating) OVER w, 0) AS t
  FROM dated
  WINDOW w AS (PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
errors AS (
  SELECT CASE WHEN n = 0 THEN 0 ELSE CAST(1 AS BIGINT) << (length(ltrim(bin(n), '0')) - 1) END AS from_n,
         rating - mu AS e_mean,
         rating - mu - CASE WHEN n = 0 THEN 0 ELSE (t - n * mu) / n END AS e_plain,
         rating - mu - (t - n * mu) / (n + 3) AS e_shrunk
  FROM earlier, mu
)
SELECT from_n, count(*) AS n_ratings, sqrt(avg(e_mean * e_mean)) AS rmse_mean,
       sqrt(avg(e_plain * e_plain)) AS rmse_plain, sqrt(avg(e_shrunk * e_shrunk)) AS rmse_shrunk
FROM errors GROUP BY from_n
