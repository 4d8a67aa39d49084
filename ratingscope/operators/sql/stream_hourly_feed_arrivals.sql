WITH s AS (
  SELECT feed, time_bucket(INTERVAL 1 HOUR, timezone('UTC', received_at)) AS window_start,
         CASE WHEN trim(line, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'blank'
              WHEN CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END THEN 'parsed' ELSE 'rejected' END AS status
  FROM feed_lines
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, feed, count(*) AS lines,
       count(*) FILTER (WHERE status = 'blank') AS blank, count(*) FILTER (WHERE status = 'rejected') AS rejected
FROM s GROUP BY window_start, feed
