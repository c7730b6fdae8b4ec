SELECT movie_id, title, genres, line_id FROM movies
