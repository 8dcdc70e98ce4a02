-- Pre-bucketed deployments counted per family, version, environment and month.
SELECT parentid AS scope, application, environment, monthly AS month, count(*) AS frequency
FROM deployment_month
WHERE parentid IS NOT NULL AND application IS NOT NULL AND environment IS NOT NULL AND monthly IS NOT NULL
GROUP BY parentid, application, environment, monthly
