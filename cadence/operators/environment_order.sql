-- Display order of every environment name deployments reach: configured first, then by name.
WITH n AS (
  SELECT DISTINCT e.name AS environment
  FROM deployment d JOIN (SELECT DISTINCT id FROM application) a ON d.appid = a.id
  JOIN environment e ON d.envid = e.id WHERE e.name IS NOT NULL
),
c AS (SELECT envname, min(id) AS oid FROM env_order WHERE envname IS NOT NULL GROUP BY envname)
SELECT n.environment, CAST(row_number() OVER (ORDER BY c.oid ASC NULLS LAST, n.environment) AS INTEGER) AS env_rank,
       c.oid IS NOT NULL AS configured
FROM n LEFT JOIN c ON n.environment = c.envname
