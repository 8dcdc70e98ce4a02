-- Stays of versions in environments: runs of deployments of one version, per family and environment id.
WITH v AS (SELECT DISTINCT id, name, coalesce(parentid, id) AS family FROM application),
d AS (
  SELECT d.deploymentid, d.appid, v.name AS application, v.family, d.envid, e.name AS environment, d.startts
  FROM (SELECT DISTINCT * FROM deployment WHERE deploymentid > 0 AND startts IS NOT NULL) d
  JOIN v ON d.appid = v.id JOIN environment e ON d.envid = e.id
),
marked AS (
  SELECT *, CASE WHEN lag(appid) OVER w IS DISTINCT FROM appid THEN 1 ELSE 0 END AS starts
  FROM d WINDOW w AS (PARTITION BY family, envid ORDER BY startts, deploymentid)
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY family, envid ORDER BY startts, deploymentid) AS run FROM marked),
stays AS (
  SELECT family, envid, environment, appid, application, arg_min(deploymentid, (startts, deploymentid)) AS first_deploymentid,
         min(startts) AS live_from, run, count(*) AS deployments
  FROM runs GROUP BY family, envid, environment, appid, application, run
)
SELECT family, envid, environment, appid, application, first_deploymentid, live_from,
       lead(live_from) OVER (PARTITION BY family, envid ORDER BY run) AS live_to, deployments
FROM stays
