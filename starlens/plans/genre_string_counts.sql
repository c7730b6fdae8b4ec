per_movie AS (SELECT movie_id, count(*) AS n FROM clean GROUP BY movie_id)
SELECT m.genres, count(*) AS n_movies, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS n_ratings
FROM movies m LEFT JOIN per_movie p ON m.movie_id = p.movie_id
GROUP BY m.genres
