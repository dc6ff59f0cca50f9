-- Prorated first_cents period, equal later periods, rounding remainder in the last (cents, half-even).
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
n AS (
    SELECT id, count(*) AS n, CAST(round(max(total_amount) * 100) AS BIGINT) AS t,
           max(days) FILTER (WHERE period_no = 1) AS d1, max(days) FILTER (WHERE period_no = 2) AS d2
    FROM periods WHERE total_amount IS NOT NULL GROUP BY id
), s1 AS (SELECT *, floor(t / n) AS q1, t - n * floor(t / n) AS r1 FROM n),
s2 AS (SELECT *, CASE WHEN 2 * r1 > n OR (2 * r1 = n AND abs(q1) % 2 = 1) THEN q1 + 1 ELSE q1 END AS monthly FROM s1),
s3 AS (SELECT *, floor(monthly * d1 / d2) AS q2, monthly * d1 - d2 * floor(monthly * d1 / d2) AS r2 FROM s2),
s4 AS (SELECT *, CASE WHEN 2 * r2 > d2 OR (2 * r2 = d2 AND abs(q2) % 2 = 1) THEN q2 + 1 ELSE q2 END AS first_cents FROM s3),
s5 AS (SELECT *, floor((t - first_cents) / (n - 1)) AS q3, (t - first_cents) - (n - 1) * floor((t - first_cents) / (n - 1)) AS r3 FROM s4 WHERE n > 1),
s6 AS (SELECT *, CASE WHEN 2 * r3 > n - 1 OR (2 * r3 = n - 1 AND abs(q3) % 2 = 1) THEN q3 + 1 ELSE q3 END AS full_cents FROM s5),
cents AS (
    SELECT id, n, t, NULL AS first_cents, NULL AS full_cents FROM n WHERE n = 1
    UNION ALL SELECT id, n, t, first_cents, full_cents FROM s6
), amounts AS (
    SELECT p.id AS contract_id, p.currency, p.total_amount, p.period_no, p.period_start, p.period_end,
           CAST(CASE WHEN c.n = 1 THEN c.t WHEN p.period_no = 1 THEN c.first_cents WHEN p.period_no = c.n
                     THEN c.t - c.first_cents - c.full_cents * (c.n - 2) ELSE c.full_cents END / 100 AS DECIMAL(18,2)) AS amount
    FROM periods p JOIN cents c ON c.id = p.id
)
SELECT contract_id, period_no, period_start, period_end, amount FROM amounts
