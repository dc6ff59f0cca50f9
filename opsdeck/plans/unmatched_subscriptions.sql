-- Active subscriptions whose billing e-mail reaches no tracker project, with the first missing link.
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
), active AS (
    SELECT * FROM latest WHERE status = 'active'
      AND CURRENT_DATE BETWEEN CAST(timezone('UTC', current_period_start) AS DATE)
                           AND CAST(timezone('UTC', current_period_end) AS DATE)
),
chain AS (
    SELECT s.id, bool_or(e.record_id IS NOT NULL) AS has_person, bool_or(c.company_id IS NOT NULL) AS has_company,
           bool_or(a._row IS NOT NULL) AS has_link, bool_or(a.linear_project_id IS NOT NULL) AS has_project
    FROM active s
    LEFT JOIN emails e ON e.email_address = s.customer_email
    LEFT JOIN companies c ON c.domain = e.domain
    LEFT JOIN account_links a ON a.attio_company_id = c.company_id
    GROUP BY s.id
)
SELECT s.id AS subscription_id, s.customer_email,
       CASE WHEN s.customer_email IS NULL THEN 'no_email'
            WHEN NOT ch.has_person THEN 'no_person'
            WHEN NOT ch.has_company THEN 'no_company'
            WHEN NOT ch.has_link THEN 'no_link'
            ELSE 'no_project' END AS stage
FROM active s JOIN chain ch ON ch.id = s.id
WHERE NOT ch.has_project
