SELECT line_id, feed, timezone('UTC', received_at) AS received_at, line
FROM feed_lines
WHERE trim(line, ' ' || chr(9) || chr(13) || chr(10)) <> ''
  AND NOT CASE WHEN json_valid(line) THEN coalesce(json_type(line) = 'OBJECT', false) ELSE false END
