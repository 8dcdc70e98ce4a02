-- Final state of the streaming latest deployment per version and environment id (positive ids only).
SELECT appid, envid, max(deploymentid) AS deploymentid, arg_max_null(startts, deploymentid) AS startts
FROM (SELECT DISTINCT * FROM deployment WHERE deploymentid > 0 AND appid IS NOT NULL)
GROUP BY appid, envid
