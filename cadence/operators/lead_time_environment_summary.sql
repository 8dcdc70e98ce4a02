-- Per scope and environment: kept versions reaching it and their mean, fastest and slowest days.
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
hund AS (SELECT *, coalesce(fq + CASE WHEN 2 * (s - 864 * fq) > 864 OR (2 * (s - 864 * fq) = 864 AND fq % 2 <> 0) THEN 1 ELSE 0 END, 0) AS hundredths FROM q),
kept AS (SELECT scope, application FROM hund GROUP BY scope, application HAVING sum(hundredths) > 0),
envs AS (SELECT DISTINCT scope, environment FROM h WHERE environment IS NOT NULL),
c AS (SELECT envname, min(id) AS oid FROM env_order WHERE envname IS NOT NULL GROUP BY envname),
configured_rank AS (
  SELECT envs.scope, envs.environment,
         row_number() OVER (PARTITION BY envs.scope ORDER BY c.oid ASC NULLS LAST, envs.environment) AS env_rank
  FROM envs LEFT JOIN c ON envs.environment = c.envname
),
inferred_rank AS (
  SELECT scope, environment, row_number() OVER (PARTITION BY scope ORDER BY min(deploymentid), environment) AS env_rank
  FROM h WHERE environment IS NOT NULL GROUP BY scope, environment
),
axis AS (
  SELECT * FROM configured_rank WHERE (SELECT count(*) FROM env_order) > 0
  UNION ALL
  SELECT * FROM inferred_rank WHERE (SELECT count(*) FROM env_order) = 0
),
cells AS (
  SELECT kept.scope, kept.application, axis.environment, CAST(axis.env_rank AS INTEGER) AS env_rank,
         coalesce(hund.hundredths, 0) / 100.0 AS days, hund.hundredths IS NOT NULL AS observed
  FROM kept JOIN axis ON kept.scope = axis.scope
  LEFT JOIN hund ON hund.scope = kept.scope AND hund.application = kept.application AND hund.environment = axis.environment
)
SELECT scope, environment, env_rank, count(*) FILTER (WHERE observed) AS versions,
       avg(days) FILTER (WHERE observed) AS mean_days, min(days) FILTER (WHERE observed) AS min_days,
       max(days) FILTER (WHERE observed) AS max_days
FROM cells GROUP BY scope, environment, env_rank
