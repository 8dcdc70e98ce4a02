-- Rows copied per relation: every row, as stored.
SELECT 'application' AS table_name, count(*) AS rows FROM application
UNION ALL SELECT 'environment', count(*) FROM environment
UNION ALL SELECT 'env_order', count(*) FROM env_order
UNION ALL SELECT 'deployment', count(*) FROM deployment
UNION ALL SELECT 'component', count(*) FROM component
UNION ALL SELECT 'application_component', count(*) FROM application_component
UNION ALL SELECT 'component_metric', count(*) FROM component_metric
UNION ALL SELECT 'deployment_month', count(*) FROM deployment_month
