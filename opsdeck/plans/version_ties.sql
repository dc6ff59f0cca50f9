-- Keys whose newest versions tie on the version column but differ in content.
WITH te AS (SELECT DISTINCT * FROM time_entries QUALIFY updated_at = max(updated_at) OVER (PARTITION BY id)),
wt AS (SELECT DISTINCT * FROM work_tasks QUALIFY updated_at = max(updated_at) OVER (PARTITION BY id)),
wc AS (SELECT DISTINCT * FROM work_clients QUALIFY updated_at = max(updated_at) OVER (PARTITION BY id)),
sh AS (SELECT DISTINCT * FROM subscription_history QUALIFY _fivetran_start = max(_fivetran_start) OVER (PARTITION BY id)),
g AS (
    SELECT 'time_entries' AS table_name, id::VARCHAR AS id, count(*) AS n FROM te GROUP BY id
    UNION ALL SELECT 'work_tasks', id::VARCHAR, count(*) FROM wt GROUP BY id
    UNION ALL SELECT 'work_clients', id::VARCHAR, count(*) FROM wc GROUP BY id
    UNION ALL SELECT 'subscription_history', id, count(*) FROM sh GROUP BY id
), ids AS (
    SELECT 'time_entries' AS table_name, count(DISTINCT id) AS ids FROM time_entries
    UNION ALL SELECT 'work_tasks', count(DISTINCT id) FROM work_tasks
    UNION ALL SELECT 'work_clients', count(DISTINCT id) FROM work_clients
    UNION ALL SELECT 'subscription_history', count(DISTINCT id) FROM subscription_history
)
SELECT ids.table_name, ids.ids, count(g.id) AS tied_ids, CAST(coalesce(sum(g.n), 0) AS BIGINT) AS tied_rows
FROM ids LEFT JOIN g ON g.table_name = ids.table_name AND g.n >= 2
GROUP BY ids.table_name, ids.ids
