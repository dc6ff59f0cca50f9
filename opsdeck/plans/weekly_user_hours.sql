-- Timesheet totals per person and week (Monday start).
WITH cur AS (
    SELECT * FROM time_entries WHERE _fivetran_deleted IS FALSE
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, _fivetran_synced DESC NULLS LAST,
        client_id DESC NULLS LAST, user_id DESC NULLS LAST, spent_date DESC NULLS LAST, rounded_hours DESC NULLS LAST, is_billable DESC NULLS LAST) = 1
)
SELECT user_id, CAST(date_trunc('week', spent_date) AS DATE) AS week_start, count(*) AS entries,
       coalesce(sum(rounded_hours), 0.0) AS hours,
       coalesce(sum(CASE WHEN is_billable THEN rounded_hours END), 0.0) AS billable_hours,
       count(DISTINCT client_id) AS clients
FROM cur WHERE spent_date IS NOT NULL
GROUP BY ALL
