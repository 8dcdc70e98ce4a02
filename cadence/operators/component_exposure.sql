-- Windows in which a component was live in an environment, in any version of any family.
WITH v AS (SELECT DISTINCT id, coalesce(parentid, id) AS family FROM application),
d AS (
  SELECT v.family, d.envid, d.appid, d.startts, d.deploymentid
  FROM (SELECT DISTINCT * FROM deployment WHERE deploymentid > 0 AND startts IS NOT NULL) d
  JOIN v ON d.appid = v.id JOIN environment e ON d.envid = e.id
),
s AS (  -- each deployment lasts until the next; empty times don't count
  SELECT *, lead(startts) OVER (PARTITION BY family, envid ORDER BY startts, deploymentid) AS ends FROM d
),
x AS (
  SELECT l.compid, s.envid, s.family, s.startts, coalesce(s.ends, TIMESTAMP '9999-01-01') AS ends
  FROM s JOIN (SELECT DISTINCT appid, compid FROM application_component) l USING (appid)
  WHERE s.ends IS NULL OR s.ends > s.startts
),
reached AS (
  SELECT *, max(ends) OVER (PARTITION BY compid, envid ORDER BY startts, family
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM x
),
numbered AS (
  SELECT *, sum(CASE WHEN reach >= startts THEN 0 ELSE 1 END) OVER (PARTITION BY compid, envid ORDER BY startts, family) AS part
  FROM reached
),
peaks AS (  -- families live at the start of each stay
  SELECT a.compid, a.envid, a.part, a.startts, count(DISTINCT b.family) AS live
  FROM (SELECT DISTINCT compid, envid, part, startts FROM numbered) a
  JOIN numbered b ON a.compid = b.compid AND a.envid = b.envid AND a.part = b.part AND b.startts <= a.startts AND a.startts < b.ends
  GROUP BY ALL
),
w AS (
  SELECT compid, envid, part, min(startts) AS live_from, nullif(max(ends), TIMESTAMP '9999-01-01') AS live_to,
         count(DISTINCT family) AS families FROM numbered GROUP BY ALL
)
SELECT w.compid, c.name AS component, w.envid, e.name AS environment, live_from, live_to, families, max(live) AS peak_families
FROM w JOIN peaks USING (compid, envid, part) JOIN environment e ON w.envid = e.id
LEFT JOIN (SELECT DISTINCT id, name FROM component) c ON w.compid = c.id
GROUP BY ALL
