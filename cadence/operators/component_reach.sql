-- Active versions, families and domains that include each component.
WITH v AS (SELECT DISTINCT id, coalesce(parentid, id) AS family, domainid FROM application WHERE status = 'N'),
l AS (SELECT DISTINCT appid, compid FROM application_component),
u AS (SELECT l.compid, count(DISTINCT v.id) AS versions, count(DISTINCT v.family) AS families,
             count(DISTINCT v.domainid) AS domains
      FROM l JOIN v ON l.appid = v.id GROUP BY l.compid)
SELECT c.id AS compid, c.name, CAST(coalesce(u.versions, 0) AS BIGINT) AS versions,
       CAST(coalesce(u.families, 0) AS BIGINT) AS families, CAST(coalesce(u.domains, 0) AS BIGINT) AS domains
FROM (SELECT DISTINCT id, name FROM component) c LEFT JOIN u ON c.id = u.compid
