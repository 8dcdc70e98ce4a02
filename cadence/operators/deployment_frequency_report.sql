-- Zero-filled monthly counts: every pair of a family against every month that family has rows in.
WITH k AS (
  SELECT parentid AS scope, application, environment, monthly AS month FROM deployment_month
  WHERE parentid IS NOT NULL AND application IS NOT NULL AND environment IS NOT NULL AND monthly IS NOT NULL
),
c AS (SELECT scope, application, environment, month, count(*) AS n FROM k GROUP BY scope, application, environment, month),
m AS (SELECT DISTINCT scope, month FROM k),
p AS (SELECT DISTINCT scope, application, environment FROM k)
SELECT p.scope, p.application, p.environment, m.month, strftime(m.month, '%b %Y') AS month_label,
       CAST(coalesce(c.n, 0) AS BIGINT) AS frequency
FROM p JOIN m ON p.scope = m.scope
LEFT JOIN c ON c.scope = p.scope AND c.application = p.application AND c.environment = p.environment AND c.month = m.month
