-- Non-blank primary and secondary e-mails per delivered contact page, in long form.
WITH c AS (
    SELECT p.id AS page_id, p.properties['Primary Email'].email AS pe, p.properties['Secondary Email'].email AS se
    FROM (SELECT unnest(results) AS p FROM page_envelopes WHERE collection_kind = 'contacts')
)
SELECT page_id, 'Primary' AS email_type, pe AS email FROM c WHERE pe IS NOT NULL AND pe <> ''
UNION ALL
SELECT page_id, 'Secondary', se FROM c WHERE se IS NOT NULL AND se <> ''
