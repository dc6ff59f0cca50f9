-- Newest live version of every time entry.
SELECT id, task_id, client_id, user_id, spent_date, hours, rounded_hours, is_billable, notes,
       external_reference, updated_at
FROM time_entries
WHERE _fivetran_deleted IS FALSE
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, _fivetran_synced DESC NULLS LAST,
        task_id DESC NULLS LAST, client_id DESC NULLS LAST, user_id DESC NULLS LAST, spent_date DESC NULLS LAST, hours DESC NULLS LAST, rounded_hours DESC NULLS LAST, is_billable DESC NULLS LAST, notes DESC NULLS LAST, external_reference DESC NULLS LAST, _fivetran_deleted DESC NULLS LAST) = 1
