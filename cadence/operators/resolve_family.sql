-- Family id per version id, as the frequency report resolves a request for that id.
WITH a AS (SELECT DISTINCT id, parentid FROM application),
c AS (
  SELECT id AS appid, 0 AS pri, coalesce(parentid, id) AS family FROM a WHERE id IS NOT NULL
  UNION ALL
  SELECT parentid AS appid, 1 AS pri, parentid AS family FROM a WHERE parentid IS NOT NULL
),
b AS (SELECT appid, min(pri) AS pri FROM c GROUP BY appid)
SELECT DISTINCT b.appid, CAST(CASE WHEN c.family = 0 THEN -1 ELSE c.family END AS BIGINT) AS family
FROM b JOIN c ON b.appid = c.appid AND b.pri = c.pri
