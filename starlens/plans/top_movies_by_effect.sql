mu AS (SELECT avg(rating) AS mu FROM clean),
eff0 AS (SELECT c.movie_id, sum(c.rating - mu.mu) / count(*) AS b_i, count(*) AS n_i
         FROM clean c, mu GROUP BY c.movie_id),
eff3 AS (SELECT c.movie_id, sum(c.rating - mu.mu) / (count(*) + 3) AS b_i, count(*) AS n_i
         FROM clean c, mu GROUP BY c.movie_id)
SELECT CAST(row_number() OVER (ORDER BY round(e.b_i, 9) DESC, e.movie_id) AS INTEGER) AS rank,
       e.movie_id, m.title, e.b_i
FROM eff0 e LEFT JOIN movies m ON e.movie_id = m.movie_id
ORDER BY round(e.b_i, 9) DESC, e.movie_id LIMIT 10
