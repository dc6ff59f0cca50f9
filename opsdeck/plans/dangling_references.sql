-- References that point at no row, per relation.
WITH st AS (SELECT s.id FROM (SELECT unnest(states) AS s FROM tracker_teams)),
cy AS (SELECT c.id FROM (SELECT unnest(cycles) AS c FROM tracker_teams)),
refs AS (
    SELECT 'time_entries.task_id' AS relation, task_id AS ref, task_id IN (SELECT id FROM work_tasks) AS ok FROM time_entries
    UNION ALL SELECT 'time_entries.client_id', client_id, client_id IN (SELECT id FROM work_clients) FROM time_entries
    UNION ALL SELECT 'tracker_issues.team_id', team_id, team_id IN (SELECT id FROM tracker_teams) FROM tracker_issues
    UNION ALL SELECT 'tracker_issues.state_id', state_id, state_id IN (SELECT id FROM st) FROM tracker_issues
    UNION ALL SELECT 'tracker_issues.cycle_id', cycle_id, cycle_id IN (SELECT id FROM cy) FROM tracker_issues
    UNION ALL SELECT 'tracker_issues.parent_id', parent_id, parent_id IN (SELECT id FROM tracker_issues) FROM tracker_issues
    UNION ALL SELECT 'tracker_issues.project_id', project_id,
                     project_id IN (SELECT linear_project_id FROM account_links WHERE linear_project_id IS NOT NULL)
              FROM tracker_issues
    UNION ALL SELECT 'issue_attachments.issue_id', issue_id, issue_id IN (SELECT id FROM tracker_issues) FROM issue_attachments
)
SELECT relation, count(*) AS checked, count(*) FILTER (WHERE NOT ok) AS dangling,
       count(DISTINCT ref) FILTER (WHERE NOT ok) AS distinct_dangling
FROM refs WHERE ref IS NOT NULL GROUP BY relation
