WITH s AS (
  SELECT feed,
         CASE WHEN trim(line, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'blank'
              WHEN CASE WHEN json_valid(line) THEN coalesce(json_type(line) = 'OBJECT', false) ELSE false END THEN 'parsed'
              ELSE 'rejected' END AS status
  FROM feed_lines
)
SELECT feed, count(*) AS lines, count(*) FILTER (WHERE status = 'blank') AS blank,
       count(*) FILTER (WHERE status = 'rejected') AS rejected,
       count(*) FILTER (WHERE status = 'parsed') AS parsed
FROM s GROUP BY feed
