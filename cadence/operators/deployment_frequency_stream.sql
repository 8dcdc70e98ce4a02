-- Final state of the streaming monthly counts: distinct deployments per family, version, environment and month.
WITH d AS (SELECT DISTINCT * FROM deployment), a AS (SELECT DISTINCT id, name, parentid FROM application)
SELECT coalesce(a.parentid, a.id) AS scope, a.name AS application, e.name AS environment,
       CAST(date_trunc('month', d.startts) AS DATE) AS month, count(*) AS frequency
FROM d JOIN a ON d.appid = a.id JOIN environment e ON d.envid = e.id
WHERE e.name IS NOT NULL AND d.startts IS NOT NULL AND a.name IS NOT NULL
GROUP BY ALL
