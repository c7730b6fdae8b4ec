d AS (SELECT file_name, epoch_us(received_at) - rated_at * 1000000 AS delay_us FROM valid_lines)
SELECT file_name, count(*) AS n_valid,
       count(*) FILTER (WHERE delay_us > CAST(86400 AS BIGINT) * 1000000) AS n_late,
       max(CAST(floor(delay_us / 1000000) AS BIGINT)) AS max_delay_seconds
FROM d GROUP BY file_name
