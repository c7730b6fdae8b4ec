latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, line_id DESC) AS rn
    FROM valid_lines) WHERE rn = 1),
scoring AS (
  SELECT * FROM latest
  WHERE user_id IN (SELECT user_id FROM clean) AND movie_id IN (SELECT movie_id FROM clean)),
mu AS (SELECT avg(rating) AS mu FROM clean),
bi AS (SELECT g."lambda", c.movie_id, sum(c.rating - mu.mu) / (count(*) + g."lambda") AS b_i
       FROM clean c, mu, grid g GROUP BY g."lambda", c.movie_id),
bu AS (SELECT e."lambda", c.user_id, sum(c.rating - mu.mu - e.b_i) / (count(*) + e."lambda") AS b_u
       FROM clean c JOIN bi e ON c.movie_id = e.movie_id, mu GROUP BY e."lambda", c.user_id),
curve AS (
  SELECT e."lambda", sqrt(avg((s.rating - mu.mu - e.b_i - u.b_u) * (s.rating - mu.mu - e.b_i - u.b_u))) AS rmse
  FROM scoring s JOIN bi e ON s.movie_id = e.movie_id
       JOIN bu u ON u.user_id = s.user_id AND u."lambda" = e."lambda", mu
  GROUP BY e."lambda")
SELECT "lambda", rmse,
       "lambda" = (SELECT "lambda" FROM curve ORDER BY rmse, "lambda" LIMIT 1) AS is_best
FROM curve ORDER BY "lambda"
