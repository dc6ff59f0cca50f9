-- Client months whose entries changed after the month closed: each month's state is worked out by itself.
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', spent_date) AS DATE) AS month FROM time_entries),
closed AS (
    SELECT * FROM (
        SELECT m.month, t.* FROM months m JOIN time_entries t
            ON timezone('UTC', t._fivetran_synced) < m.month + INTERVAL 1 MONTH
        QUALIFY row_number() OVER (PARTITION BY m.month, id ORDER BY updated_at DESC NULLS LAST, _fivetran_synced DESC NULLS LAST, client_id DESC NULLS LAST, spent_date DESC NULLS LAST,
               rounded_hours DESC NULLS LAST, _fivetran_deleted DESC NULLS LAST) = 1)
    WHERE _fivetran_deleted IS FALSE AND date_trunc('month', spent_date) = month
), cur AS (
    SELECT *, CAST(date_trunc('month', spent_date) AS DATE) AS month FROM (
        SELECT * FROM time_entries QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, _fivetran_synced DESC NULLS LAST, client_id DESC NULLS LAST, spent_date DESC NULLS LAST,
               rounded_hours DESC NULLS LAST, _fivetran_deleted DESC NULLS LAST) = 1)
    WHERE _fivetran_deleted IS FALSE
)
SELECT coalesce(c.client_id, n.client_id) AS client_id, coalesce(c.month, n.month) AS month,
       coalesce(sum(c.rounded_hours), 0.0) AS closed_hours, coalesce(sum(n.rounded_hours), 0.0) AS current_hours,
       count(*) FILTER (c.id IS NULL) AS added, count(*) FILTER (n.id IS NULL) AS removed,
       count(*) FILTER (c.id IS NOT NULL AND n.id IS NOT NULL AND c.rounded_hours IS DISTINCT FROM n.rounded_hours) AS changed
FROM closed c FULL JOIN cur n ON c.id = n.id AND c.client_id = n.client_id AND c.month = n.month
GROUP BY ALL HAVING added + removed + changed > 0
