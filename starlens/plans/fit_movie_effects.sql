mu AS (SELECT avg(rating) AS mu FROM clean),
eff0 AS (SELECT c.movie_id, sum(c.rating - mu.mu) / count(*) AS b_i, count(*) AS n_i
         FROM clean c, mu GROUP BY c.movie_id),
eff3 AS (SELECT c.movie_id, sum(c.rating - mu.mu) / (count(*) + 3) AS b_i, count(*) AS n_i
         FROM clean c, mu GROUP BY c.movie_id)
SELECT movie_id, b_i, n_i FROM eff0
