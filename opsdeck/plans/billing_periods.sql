-- Leading partial period, then monthly periods anchored on the end date's day of month.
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
)
SELECT id AS contract_id, period_no, period_start, period_end, days FROM periods
