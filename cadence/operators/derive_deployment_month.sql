-- The monthly extract derived from distinct raw deployments of known versions and environments.
WITH d AS (SELECT DISTINCT * FROM deployment), a AS (SELECT DISTINCT * FROM application)
SELECT coalesce(a.parentid, a.id) AS parentid, a.name AS application, e.name AS environment,
       CAST(date_trunc('month', d.startts) AS DATE) AS monthly
FROM d JOIN a ON d.appid = a.id JOIN environment e ON d.envid = e.id
