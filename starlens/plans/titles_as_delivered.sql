catalogue_cut AS (
  SELECT line_id, file_name, received_at, regexp_extract(line, '^(.*?)(::|$)', 1) AS id_text,
         CASE WHEN strpos(line, '::') > 0 THEN substr(line, strpos(line, '::') + 2) ELSE '' END AS rest
  FROM catalogue_lines
),
delivered AS (
  SELECT TRY_CAST(trim(id_text, E' \t\n\r\f\v') AS BIGINT) AS movie_id, file_name, line_id, received_at,
         CASE WHEN strpos(rest, '::') = 0 THEN rest ELSE substr(rest, 1, strpos(rest, '::') - 1) END AS title,
         CASE WHEN strpos(rest, '::') = 0 THEN '' ELSE substr(rest, strpos(rest, '::') + 2) END AS genres
  FROM catalogue_cut
  WHERE regexp_full_match(trim(id_text, E' \t\n\r\f\v'), '[0-9]+')
),
candidates AS (
  SELECT v.line_id, v.user_id, v.movie_id, v.rating, d.title, d.genres, d.file_name, d.line_id AS entry_line
  FROM valid_lines v JOIN delivered d ON d.movie_id = v.movie_id AND d.received_at <= v.received_at
  UNION ALL
  SELECT v.line_id, v.user_id, v.movie_id, v.rating, m.title, m.genres, NULL, m.line_id
  FROM valid_lines v LEFT JOIN movies m ON m.movie_id = v.movie_id
)
SELECT line_id, user_id, movie_id, rating, title, genres, file_name AS catalogue_file
FROM candidates
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY file_name DESC NULLS LAST, entry_line DESC) = 1
