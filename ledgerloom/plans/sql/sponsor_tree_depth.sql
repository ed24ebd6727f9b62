-- Depth and root of each legacy account, with sponsor cycles flagged.
WITH RECURSIVE
d AS (SELECT distributor_id AS id, sponsor_id FROM distributors),
n AS (
  SELECT d.id,
         CASE WHEN d.sponsor_id IS NULL OR d.sponsor_id = d.id OR d.sponsor_id NOT IN (SELECT id FROM d) THEN NULL
              ELSE d.sponsor_id END AS parent
  FROM d
),
walk(id, cur, depth) AS (
  SELECT id, id, 0 FROM n
  UNION ALL
  SELECT w.id, n.parent, w.depth + 1 FROM walk w JOIN n ON n.id = w.cur
  WHERE n.parent IS NOT NULL AND w.depth <= (SELECT count(*) FROM n)
)
, ends AS (SELECT w.id, w.cur, w.depth FROM walk w JOIN n ON n.id = w.cur WHERE n.parent IS NULL)
SELECT n.id AS distributor_id, CAST(e.depth AS BIGINT) AS depth, e.cur AS root_id, e.id IS NULL AS in_cycle
FROM n LEFT JOIN ends e ON e.id = n.id
