-- One row per Company record with its greatest name and greatest domain.
WITH el AS (
    SELECT record_id, name, unnest(json_extract(value, '$[*]')) AS e
    FROM crm_record_values
    WHERE object_noun = 'Company' AND CASE WHEN json_valid(value) THEN json_type(value) = 'ARRAY' ELSE false END
)
SELECT record_id AS company_id,
       max(CASE WHEN name = 'name' AND json_type(e, '$.value') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                THEN json_extract_string(e, '$.value') END) AS company_name,
       max(CASE WHEN name = 'domains' AND json_type(e, '$.domain') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                THEN json_extract_string(e, '$.domain') END) AS domain
FROM el GROUP BY record_id
