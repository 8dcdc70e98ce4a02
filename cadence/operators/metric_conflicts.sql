-- Components reporting two or more distinct values (null counting as one) for one stored metric name.
WITH norm AS (
  SELECT id, name, value,
         CASE WHEN length(s) = 0 THEN s ELSE left(s, 1) || regexp_replace(substr(s, 2), '([A-Z])', '_\1', 'g') END AS norm
  FROM (SELECT id, name, value, regexp_replace(name, '_+$', '') AS s FROM component_metric)
),
g AS (SELECT id, name, any_value(norm) AS norm,
             list_sort(list(DISTINCT value) FILTER (WHERE value IS NOT NULL)) AS vals,
             bool_or(value IS NULL) AS has_null, count(DISTINCT value) AS nv
      FROM norm GROUP BY id, name),
act AS (SELECT id, bool_or(coalesce(status = 'N', false)) AS active FROM component GROUP BY id)
SELECT g.id AS compid, g.name, g.norm IN ('license', 'readme', 'swagger', 'Git_Committers_Cnt', 'Git_Total_Committers_Cnt', 'Job_Triggered_By', 'Sonar_Bugs', 'Sonar_Code_Smells', 'Sonar_Violations', 'Sonar_Project_Status', 'Veracode_Score', 'Git_Lines_Added', 'Git_Lines_Deleted', 'Git_Lines_Total') AS recognised, coalesce(act.active, false) AS active,
       coalesce(g.vals, CAST([] AS VARCHAR[])) AS "values", g.has_null
FROM g LEFT JOIN act ON g.id = act.id
WHERE g.nv + CASE WHEN g.has_null THEN 1 ELSE 0 END >= 2
