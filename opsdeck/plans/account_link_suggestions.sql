-- Projects for subscriptions without one, by stated company and by domain.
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
), resolved AS (
    SELECT l.id AS subscription_id, l.customer_id, c.company_id, a.linear_project_id
    FROM latest l JOIN emails e ON e.email_address = l.customer_email JOIN companies c ON c.domain = e.domain
    JOIN account_links a ON a.attio_company_id = c.company_id
), owned AS (
    SELECT DISTINCT record_id AS company_id, json_extract_string(e, '$.domain') AS domain
    FROM (SELECT record_id, unnest(json_extract(value, '$[*]')) AS e FROM crm_record_values
          WHERE object_noun = 'Company' AND name = 'domains'
            AND CASE WHEN json_valid(value) THEN json_type(value) = 'ARRAY' ELSE false END)
    WHERE json_type(e, '$.domain') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
), stated AS (
    SELECT DISTINCT record_id, json_extract_string(e, '$.target_record_id') AS company_id
    FROM (SELECT record_id, unnest(json_extract(value, '$[*]')) AS e FROM crm_record_values
          WHERE name = 'company' AND active_until IS NULL
            AND CASE WHEN json_valid(value) THEN json_type(value) = 'ARRAY' ELSE false END)
    WHERE json_type(e, '$.target_record_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
), subs AS (
    SELECT id, nullif(lower(trim(customer_email, E' \t\r\n')), '') AS address FROM latest
    WHERE id NOT IN (SELECT subscription_id FROM resolved WHERE linear_project_id IS NOT NULL)
), found AS (
    SELECT u.id, nullif(lower(trim(s.company_id, E' \t\r\n')), '') AS company_id, 'stated' AS evidence
    FROM subs u JOIN emails e ON nullif(lower(trim(e.email_address, E' \t\r\n')), '') = u.address JOIN stated s ON s.record_id = e.record_id
    UNION ALL
    SELECT u.id, nullif(lower(trim(o.company_id, E' \t\r\n')), ''), 'domain'
    FROM subs u JOIN owned o ON nullif(lower(trim(o.domain, E' \t\r\n')), '') = nullif(regexp_extract(u.address, '@([^@]*)$', 1), '')
)
SELECT f.id AS subscription_id, a.linear_project_id, max(f.evidence) AS evidence
FROM found f JOIN account_links a ON nullif(lower(trim(a.attio_company_id, E' \t\r\n')), '') = f.company_id
WHERE a.linear_project_id IS NOT NULL GROUP BY ALL
