-- Every rollback (a deployment whose version sorts below the version of the same
-- family deployed just before it on the same environment id, numbers in names
-- compared exactly), with the deployment it undid and the hours between their
-- starts, rounded half to even to hundredths.
WITH d AS (
  SELECT DISTINCT * FROM deployment WHERE deploymentid > 0 AND startts IS NOT NULL
),
a AS (SELECT DISTINCT id, name, coalesce(parentid, id) AS family FROM application),
k AS (
  SELECT a.family, d.envid, e.name AS environment, d.deploymentid, d.appid, a.name AS application, d.startts,
         array_to_string(list_transform(regexp_extract_all(a.name, '[0-9]+|[^0-9]+'),
             lambda x: CASE WHEN regexp_full_match(x, '[0-9]+')
                            THEN lpad(CAST(length(regexp_replace(x, '^0+([0-9])', '\1')) AS VARCHAR), 6, '0')
                                 || regexp_replace(x, '^0+([0-9])', '\1')
                            ELSE x END), '') AS version_key
  FROM d JOIN a ON d.appid = a.id JOIN environment e ON d.envid = e.id
),
s AS (
  SELECT *,
         lag(deploymentid) OVER w AS previous_deploymentid,
         lag(appid) OVER w AS previous_appid,
         lag(application) OVER w AS previous_application,
         lag(startts) OVER w AS previous_deployed,
         lag(version_key) OVER w AS previous_key
  FROM k
  WINDOW w AS (PARTITION BY family, envid ORDER BY startts, deploymentid)
),
r AS (
  SELECT *, epoch_us(startts) - epoch_us(previous_deployed) AS micros
  FROM s WHERE version_key < previous_key
)
SELECT family, envid, environment, deploymentid, appid, application, startts AS deployed,
       previous_deploymentid, previous_appid, previous_application, previous_deployed,
       CAST(micros // 36000000
            + CASE WHEN 2 * (micros % 36000000) > 36000000
                     OR (2 * (micros % 36000000) = 36000000 AND (micros // 36000000) % 2 = 1)
                   THEN 1 ELSE 0 END AS DOUBLE) / 100 AS hours_to_rollback
FROM r
