-- One row per element of every email_addresses attribute value.
WITH el AS (
    SELECT record_id, unnest(json_extract(value, '$[*]')) AS e
    FROM crm_record_values
    WHERE name = 'email_addresses' AND CASE WHEN json_valid(value) THEN json_type(value) = 'ARRAY' ELSE false END
)
SELECT record_id,
       CASE WHEN json_type(e, '$.email_address') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
            THEN json_extract_string(e, '$.email_address') END AS email_address,
       CASE WHEN json_type(e, '$.email_domain') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
            THEN json_extract_string(e, '$.email_domain') END AS domain
FROM el
