catalogue_cut AS (
  SELECT line_id, file_name, regexp_extract(line, '^(.*?)(::|$)', 1) AS id_text,
         CASE WHEN strpos(line, '::') > 0 THEN substr(line, strpos(line, '::') + 2) ELSE '' END AS rest
  FROM catalogue_lines
),
delivered AS (
  SELECT TRY_CAST(trim(id_text, E' \t\n\r\f\v') AS BIGINT) AS movie_id, file_name, line_id,
         CASE WHEN strpos(rest, '::') = 0 THEN rest ELSE substr(rest, 1, strpos(rest, '::') - 1) END AS title,
         CASE WHEN strpos(rest, '::') = 0 THEN '' ELSE substr(rest, strpos(rest, '::') + 2) END AS genres
  FROM catalogue_cut
  WHERE regexp_full_match(trim(id_text, E' \t\n\r\f\v'), '[0-9]+')
),
entries AS (
  SELECT movie_id, title, genres, CAST(NULL AS VARCHAR) AS file_name, line_id FROM movies
  UNION ALL
  SELECT movie_id, title, genres, file_name, line_id FROM delivered
),
per_file AS (
  SELECT * FROM entries
  QUALIFY row_number() OVER (PARTITION BY movie_id, file_name ORDER BY line_id DESC) = 1
),
changed AS (
  SELECT * FROM per_file
  WINDOW w AS (PARTITION BY movie_id ORDER BY file_name NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR lag(title) OVER w <> title OR lag(genres) OVER w <> genres
)
SELECT movie_id, row_number() OVER w AS version, title, genres, file_name AS since_file, lead(file_name) OVER w AS until_file
FROM changed
WINDOW w AS (PARTITION BY movie_id ORDER BY file_name NULLS FIRST)
