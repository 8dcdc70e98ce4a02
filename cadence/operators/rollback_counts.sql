-- Deployments per family, environment id and month, and how many of them put the
-- environment back on a version of the family that sorts below the one deployed
-- just before (numbers in names compared exactly).
WITH d AS (
  SELECT DISTINCT * FROM deployment WHERE deploymentid > 0 AND startts IS NOT NULL
),
a AS (SELECT DISTINCT id, name, coalesce(parentid, id) AS family FROM application),
k AS (
  SELECT a.family, d.envid, e.name AS environment, d.deploymentid, d.startts,
         array_to_string(list_transform(regexp_extract_all(a.name, '[0-9]+|[^0-9]+'),
             lambda x: CASE WHEN regexp_full_match(x, '[0-9]+')
                            THEN lpad(CAST(length(regexp_replace(x, '^0+([0-9])', '\1')) AS VARCHAR), 6, '0')
                                 || regexp_replace(x, '^0+([0-9])', '\1')
                            ELSE x END), '') AS version_key
  FROM d JOIN a ON d.appid = a.id JOIN environment e ON d.envid = e.id
),
s AS (
  SELECT *, lag(version_key) OVER (PARTITION BY family, envid ORDER BY startts, deploymentid) AS previous_key
  FROM k
)
SELECT family, envid, environment, CAST(date_trunc('month', startts) AS DATE) AS month,
       count(*) AS deployments, count(*) FILTER (WHERE version_key < previous_key) AS rollbacks
FROM s
GROUP BY family, envid, environment, CAST(date_trunc('month', startts) AS DATE)
