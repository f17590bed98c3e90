-- Late and re-delivered feed rows per collection and day of change.
SELECT collection, CAST(changed_at AS DATE) AS day,
       count(DISTINCT change_id) AS n_changes,
       count(*) - count(DISTINCT change_id) AS n_redelivered,
       count(DISTINCT change_id) FILTER (WHERE arrived_at - changed_at > INTERVAL 24 HOUR) AS n_late,
       max(CAST(floor((epoch_us(arrived_at) - epoch_us(changed_at)) / 1000000.0) AS BIGINT)) AS max_delay_s
FROM file_changes GROUP BY ALL
