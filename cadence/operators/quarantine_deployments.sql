-- Quarantined deployment rows with their reason: extra copies of repeated rows, then the first failed check.
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY deploymentid, appid, envid, startts) AS copy FROM deployment
),
judged AS (
  SELECT deploymentid, appid, envid, startts,
         CASE WHEN copy > 1 THEN 'repeat'
              WHEN deploymentid <= 0 THEN 'nonpositive_id'
              WHEN appid IS NULL THEN 'null_app'
              WHEN appid NOT IN (SELECT id FROM application WHERE id IS NOT NULL) THEN 'unknown_app'
              WHEN envid IS NULL OR envid NOT IN (SELECT id FROM environment WHERE id IS NOT NULL) THEN 'unknown_env'
              WHEN startts IS NULL THEN 'null_start' END AS reason
  FROM numbered
)
SELECT * FROM judged WHERE reason IS NOT NULL
