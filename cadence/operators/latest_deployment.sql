-- Per scope, version and environment: the highest-id deployment and its lead time in days.
WITH a AS (SELECT DISTINCT * FROM application),
v AS (
  SELECT c.id, c.name, c.created, p.name AS scope FROM a c JOIN a p ON c.parentid = p.id
  UNION ALL
  SELECT id, name, created, name AS scope FROM a WHERE parentid IS NULL
),
h AS (
  SELECT DISTINCT v.scope, v.name AS application, e.name AS environment, d.deploymentid,
         make_timestamp(v.created * 1000000) AS created,
         make_timestamp(((epoch_us(d.startts) + 500000) // 1000000) * 1000000) AS deployed
  FROM deployment d JOIN v ON d.appid = v.id JOIN environment e ON d.envid = e.id
  WHERE d.deploymentid > 0
),
latest AS (
  SELECT scope, application, environment, max(deploymentid) AS deploymentid,
         arg_max_null(created, deploymentid) AS created, arg_max_null(deployed, deploymentid) AS deployed
  FROM h WHERE application IS NOT NULL AND environment IS NOT NULL
  GROUP BY scope, application, environment
),
secs AS (SELECT *, epoch(deployed) - epoch(created) AS s FROM latest),
q AS (SELECT *, CAST(floor(s / 864.0) AS BIGINT) AS fq FROM secs),
hund AS (SELECT *, coalesce(fq + CASE WHEN 2 * (s - 864 * fq) > 864 OR (2 * (s - 864 * fq) = 864 AND fq % 2 <> 0) THEN 1 ELSE 0 END, 0) AS hundredths FROM q)
SELECT scope, application, environment, deploymentid, created, deployed, hundredths / 100.0 AS days FROM hund
