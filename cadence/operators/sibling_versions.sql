-- Scorecard scope, activity and scope size of every version.
WITH a AS (SELECT DISTINCT id, parentid, status FROM application),
s AS (SELECT id AS appid,
             CASE WHEN parentid IS NOT NULL THEN 'siblings:' || CAST(parentid AS VARCHAR) ELSE 'root:' || CAST(id AS VARCHAR) END AS scope,
             coalesce(status = 'N', false) AS active
      FROM a)
SELECT appid, scope, active, count(*) OVER (PARTITION BY scope) AS scope_size FROM s
