-- Hours per client and calendar month over current live time entries.
WITH cur AS (
    SELECT * FROM time_entries WHERE _fivetran_deleted IS FALSE
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, _fivetran_synced DESC NULLS LAST,
        client_id DESC NULLS LAST, spent_date DESC NULLS LAST, rounded_hours DESC NULLS LAST, is_billable DESC NULLS LAST) = 1
), client AS (
    SELECT * FROM work_clients
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, _fivetran_synced DESC NULLS LAST,
        name DESC NULLS LAST, currency DESC NULLS LAST, is_active DESC NULLS LAST, address DESC NULLS LAST, _fivetran_deleted DESC NULLS LAST) = 1
), agg AS (
    SELECT client_id, CAST(date_trunc('month', spent_date) AS DATE) AS month, count(*) AS entries,
           coalesce(sum(rounded_hours), 0.0) AS hours,
           coalesce(sum(CASE WHEN is_billable THEN rounded_hours END), 0.0) AS billable_hours
    FROM cur GROUP BY ALL
)
SELECT a.client_id, a.month, c.name AS client_name, a.entries, a.hours, a.billable_hours
FROM agg a LEFT JOIN client c ON c.id = a.client_id
