-- Runs of days with a contract but no active subscription, or the reverse.
WITH c AS (SELECT DISTINCT ON (id) * FROM contracts ORDER BY id),
ok AS (SELECT * FROM c WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date > start_date),
m AS (
    SELECT *, CAST(date_trunc('month', start_date) + to_months(CAST(j AS INTEGER)) AS DATE) AS mj
    FROM (SELECT *, unnest(range(0, date_diff('month', date_trunc('month', start_date),
                                                      date_trunc('month', end_date)) + 3)) AS j FROM ok)
), b AS (
    SELECT *, least(day(end_date), min(day(last_day(mj))) OVER (PARTITION BY id ORDER BY j
                                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS bd
    FROM m
), cuts AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY j) AS k
    FROM (SELECT *, make_date(year(mj), month(mj), bd) AS cut FROM b) WHERE cut > start_date
), p AS (
    SELECT id, currency, total_amount, end_date, k AS period_no,
           CASE WHEN k = 1 THEN start_date ELSE lag(cut) OVER (PARTITION BY id ORDER BY k) END AS period_start,
           least(CAST(cut - INTERVAL 1 DAY AS DATE), end_date) AS period_end
    FROM cuts
), periods AS (
    SELECT id, currency, total_amount, CAST(period_no AS INTEGER) AS period_no, period_start, period_end,
           CAST(date_diff('day', period_start, period_end) + 1 AS INTEGER) AS days
    FROM p WHERE period_no = 1 OR period_start < end_date
),
known AS (SELECT CAST(timezone('UTC', max(_fivetran_synced)) AS DATE) AS until FROM subscription_history),
covered AS (
    SELECT DISTINCT c.customer_id, CAST(unnest(generate_series(CAST(p.period_start AS TIMESTAMP), CAST(p.period_end AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM periods p JOIN ok c ON c.id = p.id
), states AS (
    SELECT *, CAST(timezone('UTC', _fivetran_start) AS DATE) AS first FROM subscription_history
    QUALIFY row_number() OVER (PARTITION BY id, CAST(timezone('UTC', _fivetran_start) AS DATE)
        ORDER BY _fivetran_start DESC, _fivetran_synced DESC, status DESC NULLS LAST, customer_id DESC NULLS LAST) = 1
), spans AS (
    SELECT customer_id, status, first, coalesce(lead(first) OVER (PARTITION BY id ORDER BY first), (SELECT until + 1 FROM known)) AS next FROM states
), served AS (
    SELECT DISTINCT customer_id, CAST(unnest(generate_series(CAST(first AS TIMESTAMP), CAST(next - 1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM spans WHERE status = 'active'
), days AS (
    SELECT coalesce(c.customer_id, s.customer_id) AS customer_id, coalesce(c.day, s.day) AS day,
           CASE WHEN s.day IS NULL THEN 'contract_only' ELSE 'subscription_only' END AS kind
    FROM covered c FULL JOIN served s ON s.customer_id IS NOT DISTINCT FROM c.customer_id AND s.day = c.day
    WHERE (c.day IS NULL OR s.day IS NULL) AND coalesce(c.day, s.day) <= (SELECT until FROM known)
)
SELECT customer_id, min(day) AS first_day, max(day) AS last_day, kind
FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY customer_id, kind ORDER BY day) AS INTEGER) AS run FROM days)
GROUP BY customer_id, kind, run
