-- Points per status over the status report.
SELECT "Issue Status", sum("Points Assigned") AS "Points Assigned" FROM (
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
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_start DESC NULLS LAST, _fivetran_synced DESC NULLS LAST) = 1
),
active AS (
    SELECT * FROM latest WHERE status = 'active'
      AND CURRENT_DATE BETWEEN CAST(timezone('UTC', current_period_start) AS DATE)
                           AND CAST(timezone('UTC', current_period_end) AS DATE)
), items AS (
    SELECT customer_email, CAST(timezone('UTC', current_period_start) AS DATE) AS ps,
           CAST(timezone('UTC', current_period_end) AS DATE) AS pe, unnest(items) AS item
    FROM active
), st AS (SELECT s.id AS state_id, s.name, s.type FROM (SELECT unnest(states) AS s FROM tracker_teams))
SELECT t.identifier AS "Linear Issue ID", st.name AS "Issue Status", t.estimate AS "Points Assigned",
       CAST(timezone('UTC', t.created_at) AS DATE) AS "Created At",
       CAST(timezone('UTC', t.started_at) AS DATE) AS "Started At",
       CAST(timezone('UTC', t.completed_at) AS DATE) AS "Completed At"
FROM items i
JOIN emails e ON e.email_address = i.customer_email
JOIN companies c ON c.domain = e.domain
JOIN account_links a ON a.attio_company_id = c.company_id
JOIN tracker_issues t ON t.project_id = a.linear_project_id
JOIN st ON st.state_id = t.state_id
WHERE CAST(timezone('UTC', coalesce(t.completed_at, t.started_at, t.created_at)) AS DATE) BETWEEN i.ps AND i.pe
   OR st.type = 'started'
) GROUP BY "Issue Status"
