-- Days between consecutive deployments of each version to each environment id,
-- ordered by start time then deployment id, rounded half to even to hundredths.
WITH d AS (
  SELECT DISTINCT * FROM deployment WHERE deploymentid > 0 AND startts IS NOT NULL
),
a AS (SELECT DISTINCT id, name FROM application),
s AS (
  SELECT d.appid, a.name AS application, d.envid, e.name AS environment, d.deploymentid, d.startts AS deployed,
         lag(d.deploymentid) OVER w AS previous_deploymentid,
         lag(d.startts) OVER w AS previous_deployed
  FROM d JOIN a ON d.appid = a.id JOIN environment e ON d.envid = e.id
  WINDOW w AS (PARTITION BY d.appid, d.envid ORDER BY d.startts, d.deploymentid)
),
g AS (
  SELECT *, epoch_us(deployed) - epoch_us(previous_deployed) AS micros
  FROM s WHERE previous_deploymentid IS NOT NULL
)
SELECT appid, application, envid, environment, deploymentid, deployed, previous_deploymentid, previous_deployed,
       CAST(micros // 864000000
            + CASE WHEN 2 * (micros % 864000000) > 864000000
                     OR (2 * (micros % 864000000) = 864000000 AND (micros // 864000000) % 2 = 1)
                   THEN 1 ELSE 0 END AS DOUBLE) / 100 AS gap_days
FROM g
