-- Deployments, lead time, rollbacks and time to roll back per domain, environment and month.
WITH v AS (SELECT DISTINCT id, name, coalesce(parentid, id) AS family, domainid, created,
    array_to_string(list_transform(regexp_extract_all(name, '[0-9]+|[^0-9]+'),
        lambda x: CASE WHEN regexp_full_match(x, '[0-9]{1,2}') THEN lpad(x, 3, '0') ELSE x END), '') AS sort_key
  FROM application),
d AS (
  SELECT v.*, d.envid, e.name AS environment, d.startts, d.deploymentid, CAST(date_trunc('month', d.startts) AS DATE) AS month
  FROM (SELECT DISTINCT * FROM deployment WHERE deploymentid > 0 AND startts IS NOT NULL) d
  JOIN v ON d.appid = v.id JOIN environment e ON d.envid = e.id
),
s AS (
  SELECT *, lag(sort_key) OVER w AS previous_key, lag(startts) OVER w AS previous_startts,
         deploymentid = max(deploymentid) OVER (PARTITION BY id, environment) AS latest
  FROM d WINDOW w AS (PARTITION BY family, envid ORDER BY startts, deploymentid)
),
m AS (
  SELECT *, coalesce(sort_key < previous_key, false) AS undone,
         (epoch_us(startts) + 500000) // 1000000 - created AS seconds
  FROM s WHERE environment IS NOT NULL
),
h AS (SELECT *, CAST(floor(seconds / 864.0) AS BIGINT) AS whole FROM m)
SELECT domainid, environment, month, count(*) AS deployments,
       quantile_disc(whole + CASE WHEN 2 * (seconds - 864 * whole) > 864
                                    OR (2 * (seconds - 864 * whole) = 864 AND whole % 2 <> 0) THEN 1 ELSE 0 END, 0.5)
         FILTER (latest AND created IS NOT NULL) / 100.0 AS median_lead_days,
       count(*) FILTER (undone) AS rollbacks, count(*) FILTER (undone) / count(*) AS rollback_share,
       quantile_disc(epoch_us(startts) - epoch_us(previous_startts), 0.5) FILTER (undone) / 3600000000.0 AS median_restore_hours
FROM h GROUP BY domainid, environment, month
