-- Every named environment each known version was ever deployed to.
SELECT DISTINCT d.appid, e.name AS environment
FROM deployment d JOIN (SELECT DISTINCT id FROM application) a ON d.appid = a.id
JOIN environment e ON d.envid = e.id
WHERE e.name IS NOT NULL
