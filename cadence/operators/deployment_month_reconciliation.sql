-- Keys whose supplied and derived monthly counts differ.
WITH d AS (SELECT DISTINCT * FROM deployment), a AS (SELECT DISTINCT * FROM application),
derived_rows AS (
  SELECT coalesce(a.parentid, a.id) AS parentid, a.name AS application, e.name AS environment,
         CAST(date_trunc('month', d.startts) AS DATE) AS monthly
  FROM d JOIN a ON d.appid = a.id JOIN environment e ON d.envid = e.id
),
s AS (SELECT parentid AS scope, application, environment, monthly AS month, count(*) AS n FROM deployment_month
      WHERE parentid IS NOT NULL AND application IS NOT NULL AND environment IS NOT NULL AND monthly IS NOT NULL
      GROUP BY ALL),
r AS (SELECT parentid AS scope, application, environment, monthly AS month, count(*) AS n FROM derived_rows
      WHERE parentid IS NOT NULL AND application IS NOT NULL AND environment IS NOT NULL AND monthly IS NOT NULL
      GROUP BY ALL)
SELECT coalesce(s.scope, r.scope) AS scope, coalesce(s.application, r.application) AS application,
       coalesce(s.environment, r.environment) AS environment, coalesce(s.month, r.month) AS month,
       CAST(coalesce(s.n, 0) AS BIGINT) AS supplied, CAST(coalesce(r.n, 0) AS BIGINT) AS derived
FROM s FULL OUTER JOIN r
  ON s.scope = r.scope AND s.application = r.application AND s.environment = r.environment AND s.month = r.month
WHERE coalesce(s.n, 0) <> coalesce(r.n, 0)
