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
  SELECT v.*, d.title, d.genres, d.file_name AS entry_file, d.line_id AS entry_line, d.received_at AS arrived
  FROM valid_lines v JOIN delivered d ON d.movie_id = v.movie_id
  UNION ALL
  SELECT v.*, m.title, m.genres, NULL, m.line_id, NULL
  FROM valid_lines v JOIN movies m ON m.movie_id = v.movie_id
),
on_arrival AS (
  SELECT * FROM candidates WHERE arrived IS NULL OR arrived <= received_at
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY entry_file DESC NULLS LAST, entry_line DESC) = 1
),
later AS (
  SELECT * FROM candidates WHERE line_id NOT IN (SELECT line_id FROM on_arrival)
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY arrived, entry_file DESC, entry_line DESC) = 1
)
SELECT line_id, user_id, movie_id, rating, title, genres, received_at AS released_at FROM on_arrival
UNION ALL
SELECT line_id, user_id, movie_id, rating, title, genres, arrived AS released_at FROM later
