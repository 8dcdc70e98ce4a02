-- Components and lines that differ between each deployment and the one before it in its family and environment.
WITH v AS (SELECT DISTINCT id, coalesce(parentid, id) AS family FROM application),
d AS (
  SELECT d.deploymentid, d.appid, v.family, d.envid, d.startts
  FROM (SELECT DISTINCT * FROM deployment WHERE deploymentid > 0 AND startts IS NOT NULL) d
  JOIN v ON d.appid = v.id JOIN environment e ON d.envid = e.id
),
after AS (
  SELECT *, lag(deploymentid) OVER w AS previous_deploymentid, lag(appid) OVER w AS previous_appid
  FROM d WINDOW w AS (PARTITION BY family, envid ORDER BY startts, deploymentid)
),
links AS (SELECT DISTINCT appid, compid FROM application_component),
metric AS (
  SELECT id, name, CASE WHEN count(DISTINCT value) = 1 AND bool_and(value IS NOT NULL) THEN min(value) END AS value
  FROM (SELECT id, regexp_replace(name, '_+$', '') AS name, value FROM component_metric)
  WHERE name IN ('GitLinesAdded', 'GitLinesDeleted') GROUP BY id, name
),
lines AS (
  SELECT id, sum(CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT), 0)
                      ELSE 0 END) AS n
  FROM metric GROUP BY id
),
added AS (
  SELECT a.deploymentid, count(*) AS n, sum(coalesce(lines.n, 0)) AS lines
  FROM after a JOIN links l ON a.appid = l.appid
  LEFT JOIN links p ON p.appid = a.previous_appid AND p.compid = l.compid
  LEFT JOIN lines ON lines.id = l.compid
  WHERE a.previous_appid IS NOT NULL AND p.compid IS NULL GROUP BY a.deploymentid
),
removed AS (
  SELECT a.deploymentid, count(*) AS n
  FROM after a JOIN links l ON a.previous_appid = l.appid LEFT JOIN links p ON p.appid = a.appid AND p.compid = l.compid
  WHERE p.compid IS NULL GROUP BY a.deploymentid
)
SELECT a.deploymentid, a.family, a.envid, a.appid, a.previous_deploymentid, a.previous_appid,
       coalesce(added.n, 0) AS components_added, coalesce(removed.n, 0) AS components_removed,
       CAST(coalesce(added.lines, 0) AS DOUBLE) AS lines_changed
FROM after a LEFT JOIN added USING (deploymentid) LEFT JOIN removed USING (deploymentid)
WHERE a.previous_deploymentid IS NOT NULL
