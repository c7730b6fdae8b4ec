rejected AS (
  SELECT line_id, file_name,
         CASE WHEN regexp_replace(line, '^\s+|\s+$', '', 'g') = '' THEN 'empty_line'
              WHEN n_parts <> 4 THEN 'field_count'
              WHEN user_id IS NULL THEN 'user_id'
              WHEN movie_id IS NULL THEN 'movie_id'
              WHEN NOT regexp_full_match(regexp_replace(string_split(line, '::')[3], '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?') THEN 'stars_format'
              WHEN NOT coalesce(rating >= 0.5 AND rating <= 5 AND rating * 2 = floor(rating * 2), false) THEN 'stars_off_scale'
              ELSE 'rated_at' END AS reason
  FROM line_typed
  WHERE line_id NOT IN (SELECT line_id FROM valid_lines))
SELECT file_name, reason, count(*) AS n_lines FROM rejected GROUP BY file_name, reason
