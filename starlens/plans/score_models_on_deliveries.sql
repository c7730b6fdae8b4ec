latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, line_id DESC) AS rn
    FROM valid_lines) WHERE rn = 1),
scoring AS (
  SELECT * FROM latest
  WHERE user_id IN (SELECT user_id FROM clean) AND movie_id IN (SELECT movie_id FROM clean)),
n_cold AS (SELECT (SELECT count(*) FROM latest) - (SELECT count(*) FROM scoring) AS n_cold),
mu AS (SELECT avg(rating) AS mu FROM clean),
lams AS (SELECT unnest([0.0, 3.0]) AS lam),
bi AS (SELECT l.lam, c.movie_id, sum(c.rating - mu.mu) / (count(*) + l.lam) AS b_i
       FROM clean c, mu, lams l GROUP BY l.lam, c.movie_id),
bu AS (SELECT e.lam, c.user_id, sum(c.rating - mu.mu - e.b_i) / (count(*) + e.lam) AS b_u
       FROM clean c JOIN bi e ON c.movie_id = e.movie_id, mu GROUP BY e.lam, c.user_id),
errs AS (
  SELECT 0 AS o, 'mean' AS model, count(*) AS n, sqrt(avg((s.rating - mu.mu) * (s.rating - mu.mu))) AS rmse
  FROM scoring s, mu
  UNION ALL
  SELECT CASE WHEN e.lam = 0 THEN 1 ELSE 3 END,
         CASE WHEN e.lam = 0 THEN 'movie' ELSE 'movie_reg' END, count(*),
         sqrt(avg((s.rating - mu.mu - e.b_i) * (s.rating - mu.mu - e.b_i)))
  FROM scoring s JOIN bi e ON s.movie_id = e.movie_id, mu GROUP BY e.lam
  UNION ALL
  SELECT CASE WHEN e.lam = 0 THEN 2 ELSE 4 END,
         CASE WHEN e.lam = 0 THEN 'movie_user' ELSE 'movie_user_reg' END, count(*),
         sqrt(avg((s.rating - mu.mu - e.b_i - u.b_u) * (s.rating - mu.mu - e.b_i - u.b_u)))
  FROM scoring s JOIN bi e ON s.movie_id = e.movie_id
       JOIN bu u ON u.user_id = s.user_id AND u.lam = e.lam, mu GROUP BY e.lam)
SELECT model, n, n_cold, rmse FROM errs, n_cold ORDER BY o
