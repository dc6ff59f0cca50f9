-- Newest live version of every task.
SELECT id, name, billable_by_default, default_hourly_rate, updated_at
FROM work_tasks
WHERE _fivetran_deleted IS FALSE
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, _fivetran_synced DESC NULLS LAST,
        name DESC NULLS LAST, billable_by_default DESC NULLS LAST, default_hourly_rate DESC NULLS LAST, _fivetran_deleted DESC NULLS LAST) = 1
