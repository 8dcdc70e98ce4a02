-- Pairs of components that at least ten deployments released together.
WITH v AS (SELECT DISTINCT id, coalesce(parentid, id) AS family FROM application),
s AS (
  SELECT d.deploymentid, d.appid, lag(d.appid) OVER (PARTITION BY family, envid ORDER BY startts, deploymentid) AS previous
  FROM (SELECT DISTINCT * FROM deployment WHERE deploymentid > 0 AND startts IS NOT NULL) d
  JOIN v ON d.appid = v.id JOIN environment e ON d.envid = e.id
),
l AS (SELECT DISTINCT appid, compid FROM application_component),
r AS (
  SELECT s.deploymentid, l.compid FROM s JOIN l USING (appid) LEFT JOIN l o ON o.appid = s.previous AND o.compid = l.compid
  WHERE s.previous IS NOT NULL AND o.compid IS NULL
),
n AS (SELECT compid, count(*) AS releases FROM r GROUP BY compid),
p AS (
  SELECT a.compid AS compid_a, b.compid AS compid_b, count(*) AS together
  FROM r a JOIN r b ON a.deploymentid = b.deploymentid AND a.compid < b.compid GROUP BY ALL HAVING count(*) >= 10
),
c AS (SELECT DISTINCT id, name FROM component)
SELECT compid_a, ca.name AS component_a, compid_b, cb.name AS component_b, together,
       together / least(na.releases, nb.releases) AS share
FROM p JOIN n na ON na.compid = compid_a JOIN n nb ON nb.compid = compid_b
LEFT JOIN c ca ON ca.id = compid_a LEFT JOIN c cb ON cb.id = compid_b
