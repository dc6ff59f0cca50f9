-- Issues and points of every billing period, counted issue by issue.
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
), periods AS (
    SELECT *, CAST(timezone('UTC', current_period_start) AS DATE) AS period_start, CAST(timezone('UTC', current_period_end) AS DATE) AS period_end FROM subscription_history
    QUALIFY row_number() OVER (PARTITION BY id, CAST(timezone('UTC', current_period_start) AS DATE) ORDER BY created DESC NULLS LAST, _fivetran_start DESC NULLS LAST,
                                                            _fivetran_synced DESC NULLS LAST) = 1
), reached AS (
    SELECT DISTINCT e.email_address, a.linear_project_id
    FROM emails e JOIN companies c ON c.domain = e.domain JOIN account_links a ON a.attio_company_id = c.company_id
    WHERE a.linear_project_id IS NOT NULL
), issues AS (
    SELECT *, CAST(timezone('UTC', coalesce(completed_at, started_at, created_at)) AS DATE) AS day FROM tracker_issues
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC NULLS LAST,
        updated_at DESC NULLS LAST, identifier DESC NULLS LAST, title DESC NULLS LAST, description DESC NULLS LAST, url DESC NULLS LAST, team_id DESC NULLS LAST, state_id DESC NULLS LAST, cycle_id DESC NULLS LAST, project_id DESC NULLS LAST, parent_id DESC NULLS LAST, estimate DESC NULLS LAST, priority DESC NULLS LAST, priority_label DESC NULLS LAST, created_at DESC NULLS LAST, started_at DESC NULLS LAST, completed_at DESC NULLS LAST, due_date DESC NULLS LAST, _fivetran_deleted DESC NULLS LAST) = 1
), counted AS (
    SELECT p.id, p.period_start, count(DISTINCT r.linear_project_id) AS projects, count(i.id) AS issues,
           coalesce(sum(i.estimate), 0.0) AS points
    FROM periods p LEFT JOIN reached r ON r.email_address = p.customer_email
    LEFT JOIN issues i ON i.project_id = r.linear_project_id AND i.day BETWEEN p.period_start AND p.period_end
    GROUP BY p.id, p.period_start
), allowed AS (
    SELECT id, period_start, CAST(sum(TRY_CAST(points AS BIGINT)) AS BIGINT) AS allowance
    FROM (SELECT id, period_start, CASE WHEN json_valid(m) AND json_type(m, '$.monthly_points') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                                        THEN json_extract_string(m, '$.monthly_points') END AS points
          FROM (SELECT id, period_start, unnest(items).product_metadata AS m FROM periods))
    WHERE regexp_full_match(points, '-?[0-9]+') GROUP BY id, period_start
)
SELECT p.id AS subscription_id, p.period_start, p.period_end, c.projects, c.issues, c.points, a.allowance
FROM periods p JOIN counted c ON c.id = p.id AND c.period_start = p.period_start
LEFT JOIN allowed a ON a.id = p.id AND a.period_start = p.period_start
