-- Billable hours per client and month, at the rate that their task had on the day worked.
WITH cur AS (
    SELECT * FROM time_entries WHERE _fivetran_deleted IS FALSE
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, _fivetran_synced DESC NULLS LAST,
        task_id DESC NULLS LAST, client_id DESC NULLS LAST, spent_date DESC NULLS LAST, rounded_hours DESC NULLS LAST, is_billable DESC NULLS LAST) = 1
), days AS (SELECT DISTINCT task_id, spent_date FROM cur WHERE is_billable),
rates AS (
    SELECT d.task_id, d.spent_date, t.default_hourly_rate AS rate
    FROM days d JOIN work_tasks t ON t.id = d.task_id AND t._fivetran_deleted IS FALSE AND CAST(timezone('UTC', t.updated_at) AS DATE) <= d.spent_date
    QUALIFY row_number() OVER (PARTITION BY d.task_id, d.spent_date
        ORDER BY t.updated_at DESC, t._fivetran_synced DESC, t.default_hourly_rate DESC NULLS LAST) = 1
), client AS (
    SELECT id, currency FROM work_clients
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC, currency DESC NULLS LAST) = 1
), totals AS (
    SELECT c.client_id, CAST(date_trunc('month', c.spent_date) AS DATE) AS month, coalesce(sum(c.rounded_hours), 0.0) AS hours,
           coalesce(sum(c.rounded_hours) FILTER (WHERE r.rate IS NULL), 0.0) AS unpriced_hours,
           coalesce(sum(c.rounded_hours * r.rate), 0.0) AS amount
    FROM cur c LEFT JOIN rates r ON r.task_id = c.task_id AND r.spent_date = c.spent_date WHERE c.is_billable GROUP BY ALL
)
SELECT t.client_id, t.month, c.currency, t.hours, t.unpriced_hours, t.amount FROM totals t LEFT JOIN client c ON c.id = t.client_id
