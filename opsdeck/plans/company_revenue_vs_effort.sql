-- Amortized revenue and logged hours per CRM company and month.
WITH emails AS (
    SELECT record_id,
           CASE WHEN json_type(e, '$.email_address') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                THEN json_extract_string(e, '$.email_address') END AS email_address,
           CASE WHEN json_type(e, '$.email_domain') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                THEN json_extract_string(e, '$.email_domain') END AS domain
    FROM (SELECT record_id, unnest(json_extract(value, '$[*]')) AS e FROM crm_record_values
          WHERE name = 'email_addresses' AND CASE WHEN json_valid(value) THEN json_type(value) = 'ARRAY' ELSE false END)
), companies AS (
    SELECT record_id AS company_id,
           max(CASE WHEN name = 'name' AND json_type(e, '$.value') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN json_extract_string(e, '$.value') END) AS company_name,
           max(CASE WHEN name = 'domains' AND json_type(e, '$.domain') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN json_extract_string(e, '$.domain') END) AS domain
    FROM (SELECT record_id, name, unnest(json_extract(value, '$[*]')) AS e FROM crm_record_values
          WHERE object_noun = 'Company' AND CASE WHEN json_valid(value) THEN json_type(value) = 'ARRAY' ELSE false END)
    GROUP BY record_id
), latest AS (
    SELECT * FROM subscription_history
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY created DESC NULLS LAST, _fivetran_start DESC NULLS LAST,
                                                       _fivetran_synced DESC NULLS LAST) = 1
), c AS (SELECT DISTINCT ON (id) * FROM contracts ORDER BY id),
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
), cur AS (
    SELECT * FROM time_entries WHERE _fivetran_deleted IS FALSE
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, _fivetran_synced DESC NULLS LAST,
        spent_date DESC NULLS LAST, rounded_hours DESC NULLS LAST, external_reference DESC NULLS LAST) = 1
), li AS (
    SELECT * FROM (SELECT * FROM tracker_issues
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC NULLS LAST, updated_at DESC NULLS LAST,
            identifier DESC NULLS LAST, title DESC NULLS LAST, description DESC NULLS LAST, url DESC NULLS LAST,
            team_id DESC NULLS LAST, state_id DESC NULLS LAST, cycle_id DESC NULLS LAST, project_id DESC NULLS LAST,
            parent_id DESC NULLS LAST, estimate DESC NULLS LAST, priority DESC NULLS LAST, priority_label DESC NULLS LAST,
            created_at DESC NULLS LAST, started_at DESC NULLS LAST, completed_at DESC NULLS LAST, due_date DESC NULLS LAST,
            _fivetran_deleted DESC NULLS LAST) = 1)
    WHERE _fivetran_deleted IS FALSE
), ref AS (
    SELECT id, external_reference,
           CASE WHEN json_valid(external_reference)
                 AND json_type(external_reference, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                THEN json_extract_string(external_reference, '$.id') END AS issue_ref
    FROM cur
), refs AS (
    SELECT r.id AS time_entry_id, r.issue_ref,
           CASE WHEN r.external_reference IS NULL THEN 'none' WHEN r.issue_ref IS NULL THEN 'invalid'
                WHEN m.issue_id IS NOT NULL THEN 'matched' ELSE 'unmatched' END AS ref_status,
           m.issue_id
    FROM ref r LEFT JOIN (SELECT identifier, min(id) AS issue_id FROM li GROUP BY identifier) m ON m.identifier = r.issue_ref
), resolved AS (
    SELECT l.id AS subscription_id, l.customer_id, c.company_id, a.linear_project_id
    FROM latest l JOIN emails e ON e.email_address = l.customer_email JOIN companies c ON c.domain = e.domain
    JOIN account_links a ON a.attio_company_id = c.company_id
), revenue AS (
    SELECT r.company_id, CAST(date_trunc('month', x.period_start) AS DATE) AS month, x.currency, sum(x.amount) AS revenue
    FROM amounts x JOIN (SELECT DISTINCT ON (id) id, customer_id FROM contracts) k ON k.id = x.contract_id
    JOIN (SELECT DISTINCT company_id, customer_id FROM resolved) r ON r.customer_id = k.customer_id GROUP BY ALL
), effort AS (
    SELECT r.company_id, CAST(date_trunc('month', cur.spent_date) AS DATE) AS month, coalesce(sum(cur.rounded_hours), 0.0) AS hours
    FROM refs JOIN cur ON cur.id = refs.time_entry_id JOIN li ON li.id = refs.issue_id
    JOIN (SELECT DISTINCT company_id, linear_project_id FROM resolved) r ON r.linear_project_id = li.project_id GROUP BY ALL
)
SELECT company_id, month, currency, company_name, CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS revenue, coalesce(hours, 0.0) AS hours
FROM revenue FULL JOIN effort USING (company_id, month) JOIN companies USING (company_id)
