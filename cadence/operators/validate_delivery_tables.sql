-- Rows breaking each key and reference rule of the delivery tables, with each table's row count.
WITH app_ids AS (SELECT DISTINCT id FROM application WHERE id IS NOT NULL),
env_ids AS (SELECT DISTINCT id FROM environment WHERE id IS NOT NULL),
comp_ids AS (SELECT DISTINCT id FROM component WHERE id IS NOT NULL),
env_names AS (SELECT DISTINCT name FROM environment WHERE name IS NOT NULL),
metric_groups AS (
  SELECT id, name, count(*) AS n, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS nv
  FROM component_metric GROUP BY id, name
),
counts AS (
  SELECT 'application' AS table_name, 'repeated_id' AS rule,
         (SELECT sum(n) FROM (SELECT count(*) AS n FROM application GROUP BY id HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'application', 'unknown_parent',
         (SELECT count(*) FROM application WHERE parentid IS NOT NULL AND parentid NOT IN (SELECT id FROM app_ids))
  UNION ALL SELECT 'application', 'null_created', (SELECT count(*) FROM application WHERE created IS NULL)
  UNION ALL SELECT 'application', 'bad_status',
         (SELECT count(*) FROM application WHERE status IS NULL OR status NOT IN ('N', 'D'))
  UNION ALL SELECT 'deployment', 'repeated_id',
         (SELECT sum(n) FROM (SELECT count(*) AS n FROM deployment GROUP BY deploymentid HAVING count(*) > 1))
  UNION ALL SELECT 'deployment', 'nonpositive_id', (SELECT count(*) FROM deployment WHERE deploymentid <= 0)
  UNION ALL SELECT 'deployment', 'null_appid', (SELECT count(*) FROM deployment WHERE appid IS NULL)
  UNION ALL SELECT 'deployment', 'unknown_app',
         (SELECT count(*) FROM deployment WHERE appid IS NOT NULL AND appid NOT IN (SELECT id FROM app_ids))
  UNION ALL SELECT 'deployment', 'unknown_env',
         (SELECT count(*) FROM deployment WHERE envid IS NULL OR envid NOT IN (SELECT id FROM env_ids))
  UNION ALL SELECT 'deployment', 'null_startts', (SELECT count(*) FROM deployment WHERE startts IS NULL)
  UNION ALL SELECT 'component', 'repeated_id',
         (SELECT sum(n) FROM (SELECT count(*) AS n FROM component GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'component', 'bad_status',
         (SELECT count(*) FROM component WHERE status IS NULL OR status NOT IN ('N', 'D'))
  UNION ALL SELECT 'application_component', 'repeated_link',
         (SELECT sum(n) FROM (SELECT count(*) AS n FROM application_component GROUP BY appid, compid HAVING count(*) > 1))
  UNION ALL SELECT 'application_component', 'unknown_app',
         (SELECT count(*) FROM application_component WHERE appid NOT IN (SELECT id FROM app_ids))
  UNION ALL SELECT 'application_component', 'unknown_component',
         (SELECT count(*) FROM application_component WHERE compid NOT IN (SELECT id FROM comp_ids))
  UNION ALL SELECT 'component_metric', 'repeated_row',
         (SELECT sum(n) FROM (SELECT count(*) AS n FROM component_metric GROUP BY id, name, value HAVING count(*) > 1))
  UNION ALL SELECT 'component_metric', 'conflict', (SELECT sum(n) FROM metric_groups WHERE nv >= 2)
  UNION ALL SELECT 'component_metric', 'unknown_component',
         (SELECT count(*) FROM component_metric WHERE id NOT IN (SELECT id FROM comp_ids))
  UNION ALL SELECT 'deployment_month', 'null_key',
         (SELECT count(*) FROM deployment_month
          WHERE parentid IS NULL OR application IS NULL OR environment IS NULL OR monthly IS NULL)
  UNION ALL SELECT 'deployment_month', 'unknown_environment',
         (SELECT count(*) FROM deployment_month WHERE environment IS NOT NULL AND environment NOT IN (SELECT name FROM env_names))
),
sizes AS (
  SELECT 'application' AS table_name, count(*) AS rows FROM application
  UNION ALL SELECT 'deployment', count(*) FROM deployment
  UNION ALL SELECT 'component', count(*) FROM component
  UNION ALL SELECT 'application_component', count(*) FROM application_component
  UNION ALL SELECT 'component_metric', count(*) FROM component_metric
  UNION ALL SELECT 'deployment_month', count(*) FROM deployment_month
)
SELECT c.table_name, c.rule, CAST(coalesce(c.violations, 0) AS BIGINT) AS violations, CAST(s.rows AS BIGINT) AS rows
FROM counts c JOIN sizes s ON c.table_name = s.table_name
