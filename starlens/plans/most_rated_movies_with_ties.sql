counts AS (SELECT movie_id, count(*) AS n FROM clean GROUP BY movie_id),
ranked AS (SELECT movie_id, n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank FROM counts),
top_movies AS (SELECT * FROM ranked WHERE rank <= 5)
SELECT movie_id, n, rank FROM top_movies
