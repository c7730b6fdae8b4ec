mu AS (SELECT avg(rating) AS mu FROM clean),
eff0 AS (SELECT c.movie_id, sum(c.rating - mu.mu) / count(*) AS b_i, count(*) AS n_i
         FROM clean c, mu GROUP BY c.movie_id),
eff3 AS (SELECT c.movie_id, sum(c.rating - mu.mu) / (count(*) + 3) AS b_i, count(*) AS n_i
         FROM clean c, mu GROUP BY c.movie_id)
, vals AS (SELECT b_i FROM eff0),
xs AS (SELECT b_i AS x FROM vals),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10 AS w FROM xs),
binned AS (
  SELECT CAST(CASE WHEN hi = lo THEN 0
              ELSE least(floor(round((x - lo) / (hi - lo) * 10, 9)), 9) END AS INTEGER) AS bin,
         lo, w
  FROM xs, b)
SELECT bin, lo + bin * w AS lo_edge, lo + (bin + 1) * w AS hi_edge, count(*) AS n_movies
FROM binned GROUP BY bin, lo, w
