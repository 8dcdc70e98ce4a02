-- The compliance scorecard of every scope.
WITH norm AS (
  SELECT id, name, value,
         CASE WHEN length(s) = 0 THEN s ELSE left(s, 1) || regexp_replace(substr(s, 2), '([A-Z])', '_\1', 'g') END AS norm
  FROM (SELECT id, name, value, regexp_replace(name, '_+$', '') AS s FROM component_metric)
),
st AS (
  SELECT id, norm, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS nv, min(value) AS v
  FROM norm WHERE norm IN ('license', 'readme', 'swagger', 'Git_Committers_Cnt', 'Git_Total_Committers_Cnt', 'Job_Triggered_By', 'Sonar_Bugs', 'Sonar_Code_Smells', 'Sonar_Violations', 'Sonar_Project_Status', 'Veracode_Score', 'Git_Lines_Added', 'Git_Lines_Deleted', 'Git_Lines_Total') GROUP BY id, norm
),
mm AS (
  SELECT ids.id AS compid,
    max(CASE WHEN st.norm = 'license' AND st.nv = 1 THEN st.v END) AS license,
    max(CASE WHEN st.norm = 'readme' AND st.nv = 1 THEN st.v END) AS readme,
    max(CASE WHEN st.norm = 'swagger' AND st.nv = 1 THEN st.v END) AS swagger,
    max(CASE WHEN st.norm = 'Git_Committers_Cnt' AND st.nv = 1 THEN st.v END) AS git_committers_cnt,
    max(CASE WHEN st.norm = 'Git_Total_Committers_Cnt' AND st.nv = 1 THEN st.v END) AS git_total_committers_cnt,
    max(CASE WHEN st.norm = 'Job_Triggered_By' AND st.nv = 1 THEN st.v END) AS job_triggered_by,
    max(CASE WHEN st.norm = 'Sonar_Bugs' AND st.nv = 1 THEN st.v END) AS sonar_bugs,
    max(CASE WHEN st.norm = 'Sonar_Code_Smells' AND st.nv = 1 THEN st.v END) AS sonar_code_smells,
    max(CASE WHEN st.norm = 'Sonar_Violations' AND st.nv = 1 THEN st.v END) AS sonar_violations,
    max(CASE WHEN st.norm = 'Sonar_Project_Status' AND st.nv = 1 THEN st.v END) AS sonar_project_status,
    max(CASE WHEN st.norm = 'Veracode_Score' AND st.nv = 1 THEN st.v END) AS veracode_score,
    max(CASE WHEN st.norm = 'Git_Lines_Added' AND st.nv = 1 THEN st.v END) AS git_lines_added,
    max(CASE WHEN st.norm = 'Git_Lines_Deleted' AND st.nv = 1 THEN st.v END) AS git_lines_deleted,
    max(CASE WHEN st.norm = 'Git_Lines_Total' AND st.nv = 1 THEN st.v END) AS git_lines_total,
    coalesce(list_sort(list(st.norm) FILTER (WHERE st.nv >= 2)), CAST([] AS VARCHAR[])) AS conflict,
    coalesce(bool_or(st.norm = 'license'), false) AS license_reported,
    coalesce(bool_or(st.norm = 'readme'), false) AS readme_reported,
    coalesce(bool_or(st.norm = 'swagger'), false) AS swagger_reported,
    coalesce(bool_or(st.norm = 'Git_Committers_Cnt'), false) AS git_committers_cnt_reported,
    coalesce(bool_or(st.norm = 'Git_Total_Committers_Cnt'), false) AS git_total_committers_cnt_reported,
    coalesce(bool_or(st.norm = 'Job_Triggered_By'), false) AS job_triggered_by_reported,
    coalesce(bool_or(st.norm = 'Sonar_Bugs'), false) AS sonar_bugs_reported,
    coalesce(bool_or(st.norm = 'Sonar_Code_Smells'), false) AS sonar_code_smells_reported,
    coalesce(bool_or(st.norm = 'Sonar_Violations'), false) AS sonar_violations_reported,
    coalesce(bool_or(st.norm = 'Sonar_Project_Status'), false) AS sonar_project_status_reported,
    coalesce(bool_or(st.norm = 'Veracode_Score'), false) AS veracode_score_reported,
    coalesce(bool_or(st.norm = 'Git_Lines_Added'), false) AS git_lines_added_reported,
    coalesce(bool_or(st.norm = 'Git_Lines_Deleted'), false) AS git_lines_deleted_reported,
    coalesce(bool_or(st.norm = 'Git_Lines_Total'), false) AS git_lines_total_reported
  FROM (SELECT DISTINCT id FROM component_metric) ids LEFT JOIN st ON ids.id = st.id
  GROUP BY ids.id
),
counts AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(git_lines_added, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(git_lines_added, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT), 0) ELSE 0 END AS n_added, CASE WHEN regexp_full_match(regexp_replace(git_lines_deleted, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(git_lines_deleted, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT), 0) ELSE 0 END AS n_deleted,
         CASE WHEN regexp_full_match(regexp_replace(git_lines_total, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(git_lines_total, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT), 0) ELSE 0 END AS n_total, CASE WHEN regexp_full_match(regexp_replace(git_committers_cnt, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(git_committers_cnt, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT), 0) ELSE 0 END AS n_committers,
         CASE WHEN regexp_full_match(regexp_replace(git_total_committers_cnt, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(git_total_committers_cnt, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT), 0) ELSE 0 END AS n_total_committers
  FROM mm
),
q AS (
  SELECT *, CASE WHEN contains(job_triggered_by, 'SCM') THEN 'Y' ELSE 'N' END AS git_trigger,
         CASE WHEN n_total_committers <> 0 THEN CAST((CASE WHEN (100 * n_committers < 0) <> (n_total_committers < 0) THEN -1 ELSE 1 END) * (abs(100 * n_committers) // abs(n_total_committers) + CASE WHEN 2 * (abs(100 * n_committers) % abs(n_total_committers)) > abs(n_total_committers) OR (2 * (abs(100 * n_committers) % abs(n_total_committers)) = abs(n_total_committers) AND (abs(100 * n_committers) // abs(n_total_committers)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) WHEN 100 * n_committers <> 0 THEN 0.0 END AS contributing_committers,
         n_total_committers AS total_committers,
         CASE WHEN n_total <> 0 THEN CAST((CASE WHEN (100 * (n_added + n_deleted) < 0) <> (n_total < 0) THEN -1 ELSE 1 END) * (abs(100 * (n_added + n_deleted)) // abs(n_total) + CASE WHEN 2 * (abs(100 * (n_added + n_deleted)) % abs(n_total)) > abs(n_total) OR (2 * (abs(100 * (n_added + n_deleted)) % abs(n_total)) = abs(n_total) AND (abs(100 * (n_added + n_deleted)) // abs(n_total)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) WHEN 100 * (n_added + n_deleted) <> 0 THEN 0.0 END AS lines_changed
  FROM counts
),
apps AS (SELECT DISTINCT id AS appid, CASE WHEN parentid IS NOT NULL THEN 'siblings:' || CAST(parentid AS VARCHAR) ELSE 'root:' || CAST(id AS VARCHAR) END AS scope, domainid, name AS application FROM application WHERE status = 'N'),
comps AS (SELECT DISTINCT id AS compid, name AS component FROM component WHERE status = 'N'),
links AS (SELECT DISTINCT appid, compid FROM application_component),
members AS (
  SELECT apps.scope, apps.appid, links.compid, apps.domainid, apps.application, comps.component
  FROM links JOIN apps ON links.appid = apps.appid JOIN comps ON links.compid = comps.compid
),
inscope AS (SELECT m.*, q.* EXCLUDE (compid) FROM members m JOIN q ON m.compid = q.compid),
sd AS (SELECT scope, bool_or(license_reported) AS lic, bool_or(readme_reported) AS rdm, bool_or(swagger_reported) AS swg
       FROM inscope GROUP BY scope),
p AS (
  SELECT DISTINCT d.appid, e.name AS environment
  FROM deployment d JOIN (SELECT DISTINCT id FROM application) a ON d.appid = a.id
  JOIN environment e ON d.envid = e.id WHERE e.name IS NOT NULL
),
eo AS (SELECT envname, min(id) AS oid FROM env_order WHERE envname IS NOT NULL GROUP BY envname),
o AS (SELECT n.environment, row_number() OVER (ORDER BY eo.oid ASC NULLS LAST, n.environment) AS env_rank
      FROM (SELECT DISTINCT environment FROM p) n LEFT JOIN eo ON n.environment = eo.envname),
fl AS (SELECT p.appid, list(p.environment ORDER BY o.env_rank) AS environments
       FROM p JOIN o ON p.environment = o.environment
       WHERE regexp_replace(p.environment, '^\s+|\s+$', '', 'g') <> ''
       GROUP BY p.appid),
shaped AS (
  SELECT m.scope, m.appid, m.compid, m.domainid, m.application, m.component,
         m.sonar_bugs, m.sonar_code_smells, m.sonar_violations, m.sonar_project_status, m.veracode_score, m.git_trigger,
         m.contributing_committers, m.total_committers, m.lines_changed,
         CASE WHEN m.swagger_reported THEN m.swagger WHEN NOT sd.swg THEN 'N' END AS swagger,
         CASE WHEN m.readme_reported THEN m.readme WHEN NOT sd.rdm THEN 'N' END AS readme,
         CASE WHEN m.license_reported THEN m.license WHEN NOT sd.lic THEN 'N' END AS license,
         coalesce(fl.environments, CAST([] AS VARCHAR[])) AS environments,
         array_to_string(list_transform(regexp_extract_all(m.application, '[0-9]+|[^0-9]+'), lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') AND length(x) < 3 THEN lpad(x, 3, '0') ELSE x END), '') AS sort_key
  FROM inscope m JOIN sd ON m.scope = sd.scope LEFT JOIN fl ON m.appid = fl.appid
),
report AS (
  SELECT * EXCLUDE (sort_key),
         CAST(row_number() OVER (PARTITION BY scope ORDER BY sort_key DESC, component DESC) AS INTEGER) AS row_no
  FROM shaped
)
SELECT * FROM report
