-- Subscriptions by the month they began, and how many of them are active at the end of each later month.
WITH s AS (SELECT id, CAST(date_trunc('month', timezone('UTC', min(created))) AS DATE) AS cohort FROM subscription_history GROUP BY id),
ends AS (
    SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AS closed
    FROM (SELECT unnest(generate_series((SELECT CAST(min(cohort) AS TIMESTAMP) FROM s),
        (SELECT timezone('UTC', max(_fivetran_synced)) FROM subscription_history), INTERVAL 1 MONTH)) AS m)
    WHERE m + INTERVAL 1 MONTH <= (SELECT timezone('UTC', max(_fivetran_synced)) FROM subscription_history)
), states AS (
    SELECT e.month, h.id, h.status FROM ends e JOIN subscription_history h ON timezone('UTC', h._fivetran_start) < e.closed
    QUALIFY row_number() OVER (PARTITION BY e.month, h.id ORDER BY h._fivetran_start DESC, h._fivetran_synced DESC, h.status DESC NULLS LAST) = 1
)
SELECT s.cohort, e.month, count(*) AS subscriptions, count(*) FILTER (WHERE t.status = 'active') AS active
FROM s JOIN ends e ON e.month >= s.cohort LEFT JOIN states t ON t.id = s.id AND t.month = e.month
GROUP BY s.cohort, e.month
