-- Distinct contact page e-mails checked against CRM e-mail addresses.
WITH pages AS (
    SELECT collection_id, collection_kind, fetched_at, request_seq, unnest(results) AS p FROM page_envelopes
), dp AS (
    SELECT * FROM pages
    QUALIFY row_number() OVER (PARTITION BY collection_id, p.id ORDER BY fetched_at DESC, request_seq DESC) = 1
),
emails AS (
    SELECT record_id,
           CASE WHEN json_type(e, '$.email_address') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                THEN json_extract_string(e, '$.email_address') END AS email_address
    FROM (SELECT record_id, unnest(json_extract(value, '$[*]')) AS e FROM crm_record_values
          WHERE name = 'email_addresses' AND CASE WHEN json_valid(value) THEN json_type(value) = 'ARRAY' ELSE false END)
), c AS (
    SELECT p.id AS page_id, p.properties['Primary Email'].email AS pe, p.properties['Secondary Email'].email AS se
    FROM dp WHERE collection_kind = 'contacts'
), l AS (
    SELECT page_id, 'Primary' AS email_type, pe AS email FROM c WHERE pe IS NOT NULL AND pe <> ''
    UNION ALL
    SELECT page_id, 'Secondary', se FROM c WHERE se IS NOT NULL AND se <> ''
)
SELECT page_id, email_type, email,
       EXISTS (SELECT 1 FROM emails e WHERE e.email_address = l.email) AS exact_match,
       EXISTS (SELECT 1 FROM emails e WHERE lower(regexp_replace(e.email_address, '^\s+|\s+$', '', 'g'))
                                            = lower(regexp_replace(l.email, '^\s+|\s+$', '', 'g'))) AS folded_match,
       (SELECT count(DISTINCT record_id) FROM emails e
         WHERE lower(regexp_replace(e.email_address, '^\s+|\s+$', '', 'g'))
             = lower(regexp_replace(l.email, '^\s+|\s+$', '', 'g'))) AS crm_records
FROM l
