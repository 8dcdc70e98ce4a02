-- Versions that no deployment row names.
SELECT a.id AS appid, a.name, a.status, a.created, coalesce(a.parentid, a.id) AS family
FROM (SELECT DISTINCT * FROM application) a
WHERE a.id NOT IN (SELECT appid FROM deployment WHERE appid IS NOT NULL)
