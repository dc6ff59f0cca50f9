-- Hours per client and day over the merged current state of time entries.
WITH cur AS (
    SELECT * FROM (
        SELECT * FROM time_entries
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, _fivetran_synced DESC NULLS LAST,
        task_id DESC NULLS LAST, client_id DESC NULLS LAST, user_id DESC NULLS LAST, spent_date DESC NULLS LAST, hours DESC NULLS LAST, rounded_hours DESC NULLS LAST, is_billable DESC NULLS LAST, notes DESC NULLS LAST, external_reference DESC NULLS LAST, _fivetran_deleted DESC NULLS LAST) = 1
    ) WHERE _fivetran_deleted IS FALSE
)
SELECT client_id, spent_date, count(*) AS entries, coalesce(sum(rounded_hours), 0.0) AS hours FROM cur GROUP BY ALL
