-- Deployments (positive ids, known environments) of each lead-time scope's versions.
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
)
SELECT * FROM h
