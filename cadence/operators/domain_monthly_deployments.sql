-- Distinct deployments and versions per owning domain, environment and month.
WITH d AS (SELECT DISTINCT * FROM deployment WHERE startts IS NOT NULL),
a AS (SELECT DISTINCT id, domainid FROM application)
SELECT a.domainid, e.name AS environment, CAST(date_trunc('month', d.startts) AS DATE) AS month,
       count(*) AS deployments, count(DISTINCT d.appid) AS versions
FROM d JOIN a ON d.appid = a.id JOIN environment e ON d.envid = e.id
GROUP BY ALL
