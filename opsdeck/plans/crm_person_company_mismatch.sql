-- People whose stated companies and e-mail companies have nothing in common.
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
), people AS (SELECT DISTINCT record_id FROM crm_record_values WHERE object_noun = 'Person'),
stated AS (
    SELECT DISTINCT record_id, json_extract_string(e, '$.target_record_id') AS company_id
    FROM (SELECT record_id, unnest(json_extract(value, '$[*]')) AS e FROM crm_record_values
          WHERE name = 'company' AND active_until IS NULL
            AND CASE WHEN json_valid(value) THEN json_type(value) = 'ARRAY' ELSE false END)
    WHERE json_type(e, '$.target_record_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
), s AS (
    SELECT record_id, list_sort(list(DISTINCT company_id)) AS ids FROM stated
    WHERE company_id IN (SELECT company_id FROM companies) GROUP BY record_id
), m AS (
    SELECT e.record_id, list_sort(list(DISTINCT c.company_id)) AS ids FROM emails e JOIN companies c ON c.domain = e.domain GROUP BY e.record_id
)
SELECT record_id AS person_record_id, s.ids AS stated_company_ids, m.ids AS email_company_ids
FROM people JOIN s USING (record_id) JOIN m USING (record_id) WHERE NOT list_has_any(s.ids, m.ids)
