-- One row per distinct time-entry version with its validity interval.
WITH v AS (SELECT DISTINCT * FROM time_entries WHERE updated_at IS NOT NULL)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version_no, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current, _fivetran_deleted AS deleted,
       task_id, client_id, hours, rounded_hours
FROM v
WINDOW w AS (PARTITION BY id ORDER BY updated_at ASC NULLS FIRST, _fivetran_synced ASC NULLS FIRST,
    task_id ASC NULLS FIRST, client_id ASC NULLS FIRST, user_id ASC NULLS FIRST, spent_date ASC NULLS FIRST, hours ASC NULLS FIRST, rounded_hours ASC NULLS FIRST, is_billable ASC NULLS FIRST, notes ASC NULLS FIRST, external_reference ASC NULLS FIRST, _fivetran_deleted ASC NULLS FIRST)
