-- Recognised metrics, one row per component and one column per metric, with clashing names listed.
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
)
SELECT compid, license, readme, swagger, git_committers_cnt, git_total_committers_cnt, job_triggered_by, sonar_bugs, sonar_code_smells, sonar_violations, sonar_project_status, veracode_score, git_lines_added, git_lines_deleted, git_lines_total, conflict FROM mm
