-- Distinct metric rows of active components in active versions, with the version's scorecard scope.
WITH apps AS (SELECT DISTINCT id AS appid, CASE WHEN parentid IS NOT NULL THEN 'siblings:' || CAST(parentid AS VARCHAR) ELSE 'root:' || CAST(id AS VARCHAR) END AS scope, domainid, name AS application FROM application WHERE status = 'N'),
comps AS (SELECT DISTINCT id AS compid, name AS component FROM component WHERE status = 'N'),
links AS (SELECT DISTINCT appid, compid FROM application_component),
members AS (
  SELECT apps.scope, apps.appid, links.compid, apps.domainid, apps.application, comps.component
  FROM links JOIN apps ON links.appid = apps.appid JOIN comps ON links.compid = comps.compid
)
SELECT DISTINCT m.scope, m.domainid, m.appid, m.compid, m.application, m.component, cm.name, cm.value
FROM members m JOIN component_metric cm ON cm.id = m.compid
