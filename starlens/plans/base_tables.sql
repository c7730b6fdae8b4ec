-- Shared definitions: clean ratings, parsed movies, valid delivery lines,
-- the rated table and both study holdouts (outer: p 0.1, seed 1; inner: p 0.2, seed 2).
clean AS (
  SELECT user_id, movie_id, rating, rated_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
    FROM ratings
    WHERE movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2))
  WHERE rn = 1
),
movie_cut AS (
  SELECT line_id, line,
         CASE WHEN strpos(line, '::') = 0 THEN line ELSE substr(line, 1, strpos(line, '::') - 1) END AS id_text,
         CASE WHEN strpos(line, '::') = 0 THEN NULL ELSE substr(line, strpos(line, '::') + 2) END AS rest
  FROM movie_lines
),
movie_parsed AS (
  SELECT line_id, line,
         CASE WHEN regexp_full_match(regexp_replace(id_text, '^\s+|\s+$', '', 'g'), '[0-9]+')
              THEN TRY_CAST(regexp_replace(id_text, '^\s+|\s+$', '', 'g') AS BIGINT) END AS movie_id,
         CASE WHEN rest IS NULL THEN ''
              WHEN strpos(rest, '::') = 0 THEN rest
              ELSE substr(rest, 1, strpos(rest, '::') - 1) END AS title,
         CASE WHEN rest IS NULL OR strpos(rest, '::') = 0 THEN '' ELSE substr(rest, strpos(rest, '::') + 2) END AS genres
  FROM movie_cut
),
movies AS (
  SELECT movie_id, title, genres, line_id FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) AS rn
    FROM movie_parsed WHERE movie_id IS NOT NULL)
  WHERE rn = 1
),
line_parts AS (
  SELECT line_id, file_name, received_at, line,
         len(string_split(line, '::')) AS n_parts,
         regexp_replace(string_split(line, '::')[1], '^\s+|\s+$', '', 'g') AS f1,
         regexp_replace(string_split(line, '::')[2], '^\s+|\s+$', '', 'g') AS f2,
         regexp_replace(string_split(line, '::')[3], '^\s+|\s+$', '', 'g') AS f3,
         regexp_replace(string_split(line, '::')[4], '^\s+|\s+$', '', 'g') AS f4
  FROM rating_lines
),
line_typed AS (
  SELECT line_id, file_name, received_at, line, n_parts,
         CASE WHEN regexp_full_match(f1, '[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f2, '[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS movie_id,
         CASE WHEN regexp_full_match(f3, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f3 AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(f4, '[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS rated_at
  FROM line_parts
),
valid_lines AS (
  SELECT line_id, file_name, received_at, user_id, movie_id, rating, rated_at
  FROM line_typed
  WHERE n_parts = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
    AND rating >= 0.5 AND rating <= 5 AND rating * 2 = floor(rating * 2)
),
rated AS (
  SELECT c.user_id, c.movie_id, c.rating, c.rated_at, m.title, m.genres
  FROM clean c LEFT JOIN movies m ON c.movie_id = m.movie_id
),
outer_q AS (SELECT quantile_cont(rating, [0, 0.25, 0.5, 0.75]) AS q FROM rated),
outer_s AS (
  SELECT r.*,
         (CASE WHEN rating > q[2] AND q[2] > q[1] THEN 1 ELSE 0 END
        + CASE WHEN rating > q[3] AND q[3] > q[2] THEN 1 ELSE 0 END
        + CASE WHEN rating > q[4] AND q[4] > q[3] THEN 1 ELSE 0 END) AS stratum,
         md5(concat_ws(':', '1', user_id, movie_id)) AS h
  FROM rated r, outer_q
),
outer_h AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, user_id, movie_id)
            <= ceil(0.1 * count(*) OVER (PARTITION BY stratum)) AS held
  FROM outer_s
),
outer_l AS (
  SELECT *,
         (NOT held) OR user_id IN (SELECT user_id FROM outer_h WHERE NOT held) AS user_seen,
         (NOT held) OR movie_id IN (SELECT movie_id FROM outer_h WHERE NOT held) AS movie_seen
  FROM outer_h
),
dev AS (
  SELECT user_id, movie_id, rating, rated_at, title, genres FROM outer_l
  WHERE NOT (held AND user_seen AND movie_seen)
),
validation AS (
  SELECT user_id, movie_id, rating, rated_at, title, genres FROM outer_l
  WHERE held AND user_seen AND movie_seen
),
inner_q AS (SELECT quantile_cont(rating, [0, 0.25, 0.5, 0.75]) AS q FROM dev),
inner_s AS (
  SELECT d.*,
         (CASE WHEN rating > q[2] AND q[2] > q[1] THEN 1 ELSE 0 END
        + CASE WHEN rating > q[3] AND q[3] > q[2] THEN 1 ELSE 0 END
        + CASE WHEN rating > q[4] AND q[4] > q[3] THEN 1 ELSE 0 END) AS stratum,
         md5(concat_ws(':', '2', user_id, movie_id)) AS h
  FROM dev d, inner_q
),
inner_h AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, user_id, movie_id)
            <= ceil(0.2 * count(*) OVER (PARTITION BY stratum)) AS held
  FROM inner_s
),
inner_l AS (
  SELECT *,
         (NOT held) OR user_id IN (SELECT user_id FROM inner_h WHERE NOT held) AS user_seen,
         (NOT held) OR movie_id IN (SELECT movie_id FROM inner_h WHERE NOT held) AS movie_seen
  FROM inner_h
),
train AS (SELECT user_id, movie_id, rating, rated_at, title, genres FROM inner_l WHERE NOT held),
test AS (
  SELECT user_id, movie_id, rating, rated_at, title, genres FROM inner_l
  WHERE held AND user_seen AND movie_seen
),
grid AS (SELECT CAST(range AS DOUBLE) * 0.5 AS "lambda" FROM range(21))
