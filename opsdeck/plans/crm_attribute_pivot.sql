-- One row per record with its open-ended attribute values pivoted into columns.
WITH el AS (
    SELECT record_id, object_noun, name, unnest(json_extract(value, '$[*]')) AS e
    FROM crm_record_values
    WHERE active_until IS NULL AND CASE WHEN json_valid(value) THEN json_type(value) = 'ARRAY' ELSE false END
), f AS (
    SELECT record_id, object_noun, name,
           CASE WHEN json_type(e, '$.value') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(e, '$.value') END AS v,
           CASE WHEN json_type(e, '$.full_name') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(e, '$.full_name') END AS fn,
           CASE WHEN json_type(e, '$.domain') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(e, '$.domain') END AS d,
           CASE WHEN json_type(e, '$.email_address') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(e, '$.email_address') END AS em,
           CASE WHEN json_type(e, '$.target_record_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(e, '$.target_record_id') END AS t
    FROM el
)
SELECT record_id, max(object_noun) AS object_noun,
       max(CASE WHEN name = 'name' THEN greatest(v, fn) END) AS name,
       coalesce(list_sort(list(DISTINCT d) FILTER (WHERE name = 'domains' AND d IS NOT NULL)), []) AS domains,
       coalesce(list_sort(list(DISTINCT em) FILTER (WHERE name = 'email_addresses' AND em IS NOT NULL)), []) AS email_addresses,
       max(CASE WHEN name = 'company' THEN t END) AS company_record_id,
       CAST(count(DISTINCT name) AS INTEGER) AS attributes
FROM f GROUP BY record_id
