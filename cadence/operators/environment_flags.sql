-- Per version, the non-blank environments it reached, in display order.
WITH p AS (
  SELECT DISTINCT d.appid, e.name AS environment
  FROM deployment d JOIN (SELECT DISTINCT id FROM application) a ON d.appid = a.id
  JOIN environment e ON d.envid = e.id WHERE e.name IS NOT NULL
),
c AS (SELECT envname, min(id) AS oid FROM env_order WHERE envname IS NOT NULL GROUP BY envname),
o AS (SELECT n.environment, row_number() OVER (ORDER BY c.oid ASC NULLS LAST, n.environment) AS env_rank
      FROM (SELECT DISTINCT environment FROM p) n LEFT JOIN c ON n.environment = c.envname),
l AS (SELECT p.appid, list(p.environment ORDER BY o.env_rank) AS environments
      FROM p JOIN o ON p.environment = o.environment
      WHERE regexp_replace(p.environment, '^\s+|\s+$', '', 'g') <> ''
      GROUP BY p.appid)
SELECT a.id AS appid, coalesce(l.environments, CAST([] AS VARCHAR[])) AS environments,
       CAST(len(coalesce(l.environments, CAST([] AS VARCHAR[]))) AS INTEGER) AS deployed_count
FROM (SELECT DISTINCT id FROM application) a LEFT JOIN l ON a.id = l.appid
