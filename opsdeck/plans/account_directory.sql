-- Every CRM company with its domains, people, subscriptions and projects.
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
), owned AS (
    SELECT DISTINCT record_id AS company_id, json_extract_string(e, '$.domain') AS domain
    FROM (SELECT record_id, unnest(json_extract(value, '$[*]')) AS e FROM crm_record_values
          WHERE object_noun = 'Company' AND name = 'domains'
            AND CASE WHEN json_valid(value) THEN json_type(value) = 'ARRAY' ELSE false END)
    WHERE json_type(e, '$.domain') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
), resolved AS (
    SELECT l.id AS subscription_id, l.customer_id, c.company_id, a.linear_project_id
    FROM latest l JOIN emails e ON e.email_address = l.customer_email JOIN companies c ON c.domain = e.domain
    JOIN account_links a ON a.attio_company_id = c.company_id
)
SELECT c.company_id, c.company_name,
       coalesce((SELECT list_sort(list(o.domain)) FROM owned o WHERE o.company_id = c.company_id), []) AS domains,
       (SELECT count(DISTINCT e.record_id) FROM emails e WHERE e.domain = c.domain) AS people,
       coalesce((SELECT list_sort(list(DISTINCT r.subscription_id)) FROM resolved r WHERE r.company_id = c.company_id), []) AS subscription_ids,
       coalesce((SELECT list_sort(list(DISTINCT a.linear_project_id)) FROM account_links a
                 WHERE a.attio_company_id = c.company_id AND a.linear_project_id IS NOT NULL), []) AS project_ids
FROM companies c
