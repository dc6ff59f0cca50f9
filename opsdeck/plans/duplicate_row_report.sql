-- Exact re-delivered rows per flat table.
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS duplicate_rows FROM (
SELECT 'time_entries' AS table_name, (SELECT count(*) FROM time_entries) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM time_entries)) AS distinct_rows
UNION ALL SELECT 'work_tasks', (SELECT count(*) FROM work_tasks), (SELECT count(*) FROM (SELECT DISTINCT * FROM work_tasks))
UNION ALL SELECT 'work_clients', (SELECT count(*) FROM work_clients), (SELECT count(*) FROM (SELECT DISTINCT * FROM work_clients))
UNION ALL SELECT 'tracker_issues', (SELECT count(*) FROM tracker_issues), (SELECT count(*) FROM (SELECT DISTINCT * FROM tracker_issues))
UNION ALL SELECT 'issue_attachments', (SELECT count(*) FROM issue_attachments), (SELECT count(*) FROM (SELECT DISTINCT * FROM issue_attachments))
UNION ALL SELECT 'subscription_history', (SELECT count(*) FROM subscription_history), (SELECT count(*) FROM (SELECT DISTINCT * FROM subscription_history))
UNION ALL SELECT 'crm_record_values', (SELECT count(*) FROM crm_record_values), (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_record_values))
UNION ALL SELECT 'account_links', (SELECT count(*) FROM account_links), (SELECT count(*) FROM (SELECT DISTINCT * FROM account_links))
UNION ALL SELECT 'contracts', (SELECT count(*) FROM contracts), (SELECT count(*) FROM (SELECT DISTINCT * FROM contracts))
)
