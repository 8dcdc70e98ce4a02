-- Steps between the environments a version reaches, with exact quantiles of the wait in days.
WITH v AS (SELECT DISTINCT id FROM application),
d AS (
  SELECT d.deploymentid, d.appid, e.name AS environment, d.startts
  FROM (SELECT DISTINCT * FROM deployment WHERE deploymentid > 0 AND startts IS NOT NULL) d
  JOIN v ON d.appid = v.id JOIN environment e ON d.envid = e.id WHERE e.name IS NOT NULL
),
firsts AS (SELECT appid, environment, min((startts, deploymentid)) AS f FROM d GROUP BY appid, environment),
steps AS (
  SELECT environment AS from_environment, lead(environment) OVER w AS to_environment,
         date_diff('microsecond', f[1], lead(f[1]) OVER w) / 86400000000.0 AS days
  FROM firsts WINDOW w AS (PARTITION BY appid ORDER BY f)
)
SELECT from_environment, to_environment, count(*) AS promotions,
       quantile_disc(days, 0.5) AS median_days, quantile_disc(days, 0.9) AS p90_days
FROM steps WHERE to_environment IS NOT NULL GROUP BY from_environment, to_environment
