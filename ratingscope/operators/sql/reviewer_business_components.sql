WITH RECURSIVE edges AS (
  SELECT DISTINCT business_id, user_id FROM review WHERE business_id IS NOT NULL AND user_id IS NOT NULL
), nodes AS (
  SELECT DISTINCT business_id FROM review WHERE business_id IS NOT NULL
), labels(business_id, label) USING KEY (business_id) AS (
  SELECT business_id, business_id FROM nodes
  UNION
  SELECT e2.business_id, min(l.label)
  FROM labels l
  JOIN edges e1 ON e1.business_id = l.business_id
  JOIN edges e2 ON e2.user_id = e1.user_id
  JOIN recurring.labels cur ON cur.business_id = e2.business_id
  GROUP BY e2.business_id, cur.label
  HAVING min(l.label) < cur.label
), user_labels AS (
  SELECT e.user_id, min(l.label) AS label FROM edges e JOIN labels l USING (business_id) GROUP BY e.user_id
), sizes AS (
  SELECT label, count(*) AS businesses FROM labels GROUP BY label
), people AS (
  SELECT label, count(*) AS users FROM user_labels GROUP BY label
)
SELECT l.business_id, l.label AS component, s.businesses, coalesce(p.users, 0) AS users
FROM labels l JOIN sizes s USING (label) LEFT JOIN people p USING (label)
