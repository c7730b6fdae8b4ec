mu AS (SELECT avg(rating) AS mu FROM clean),
eff0 AS (SELECT c.movie_id, sum(c.rating - mu.mu) / count(*) AS b_i, count(*) AS n_i
         FROM clean c, mu GROUP BY c.movie_id),
eff3 AS (SELECT c.movie_id, sum(c.rating - mu.mu) / (count(*) + 3) AS b_i, count(*) AS n_i
         FROM clean c, mu GROUP BY c.movie_id)
SELECT 'movie' AS effect_of, movie_id AS id, b_i AS effect, n_i AS n FROM eff3
UNION ALL
SELECT 'user', c.user_id, sum(c.rating - mu.mu - e.b_i) / (count(*) + 3), count(*)
FROM clean c JOIN eff3 e ON c.movie_id = e.movie_id, mu GROUP BY c.user_id
