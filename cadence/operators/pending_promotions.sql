-- Live versions that the report lists above the version live in their family's next configured environment.
WITH v AS (SELECT DISTINCT id, name, coalesce(parentid, id) AS family,
    array_to_string(list_transform(regexp_extract_all(name, '[0-9]+|[^0-9]+'),
        lambda x: CASE WHEN regexp_full_match(x, '[0-9]{1,2}') THEN lpad(x, 3, '0') ELSE x END), '') AS sort_key
  FROM application),
d AS (
  SELECT v.family, d.envid, e.name AS environment, d.appid, v.name AS application, v.sort_key, d.startts, d.deploymentid
  FROM (SELECT DISTINCT * FROM deployment WHERE deploymentid > 0 AND startts IS NOT NULL) d
  JOIN v ON d.appid = v.id JOIN environment e ON d.envid = e.id
),
turned AS (  -- rows after the last deployment of any other version there
  SELECT *, last_value(appid) OVER w AS live FROM d
  WINDOW w AS (PARTITION BY family, envid ORDER BY startts, deploymentid ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
others AS (SELECT family, envid, max((startts, deploymentid)) AS latest FROM turned WHERE appid <> live GROUP BY family, envid),
stays AS (
  SELECT t.family, t.envid, t.environment, t.appid, t.application, t.sort_key, min(t.startts) AS live_from
  FROM turned t LEFT JOIN others o USING (family, envid)
  WHERE o.latest IS NULL OR (t.startts, t.deploymentid) > o.latest
  GROUP BY ALL
),
c AS (SELECT envname, min(id) AS place FROM env_order WHERE envname IS NOT NULL GROUP BY envname),
steps AS (
  SELECT s.*, lead(envid) OVER w AS next_envid, lead(environment) OVER w AS next_environment,
         lead(appid) OVER w AS next_appid, lead(sort_key) OVER w AS next_key
  FROM stays s JOIN c ON s.environment = c.envname WINDOW w AS (PARTITION BY family ORDER BY c.place, envid)
)
SELECT family, envid, environment, appid, application, live_from, next_envid, next_environment, next_appid,
       list_sort(ARRAY(SELECT DISTINCT compid FROM application_component l WHERE l.appid = s.appid
                       AND compid NOT IN (SELECT compid FROM application_component n WHERE n.appid = s.next_appid))) AS components_added,
       list_sort(ARRAY(SELECT DISTINCT compid FROM application_component l WHERE l.appid = s.next_appid
                       AND compid NOT IN (SELECT compid FROM application_component n WHERE n.appid = s.appid))) AS components_removed
FROM steps s WHERE sort_key > next_key
