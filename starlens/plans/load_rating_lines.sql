SELECT line_id, file_name, received_at, user_id, movie_id, rating, rated_at FROM valid_lines
