-- Natural descending version order within each scorecard scope.
WITH n AS (
  SELECT DISTINCT CASE WHEN parentid IS NOT NULL THEN 'siblings:' || CAST(parentid AS VARCHAR) ELSE 'root:' || CAST(id AS VARCHAR) END AS scope,
         name AS application
  FROM (SELECT DISTINCT * FROM application)
),
k AS (
  SELECT scope, application,
         array_to_string(list_transform(regexp_extract_all(application, '[0-9]+|[^0-9]+'),
             lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') AND length(x) < 3 THEN lpad(x, 3, '0') ELSE x END), '') AS sort_key
  FROM n
)
SELECT scope, application, sort_key, CAST(rank() OVER (PARTITION BY scope ORDER BY sort_key DESC) AS INTEGER) AS version_rank
FROM k
