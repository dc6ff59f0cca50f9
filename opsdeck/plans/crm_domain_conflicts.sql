-- Companies carrying two or more distinct domains.
WITH el AS (
    SELECT record_id, unnest(json_extract(value, '$[*]')) AS e
    FROM crm_record_values
    WHERE object_noun = 'Company' AND name = 'domains'
      AND CASE WHEN json_valid(value) THEN json_type(value) = 'ARRAY' ELSE false END
), d AS (
    SELECT DISTINCT record_id, json_extract_string(e, '$.domain') AS domain FROM el
    WHERE json_type(e, '$.domain') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
)
SELECT record_id AS company_id, list_sort(list(domain)) AS domains, max(domain) AS kept_domain,
       CAST(count(*) AS INTEGER) AS domain_count
FROM d GROUP BY record_id HAVING count(*) >= 2
