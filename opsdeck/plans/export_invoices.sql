-- Invoice number per delivered page.
SELECT p.id AS page_id, p.properties['Invoice Number'].title[1].plain_text AS invoice_number
FROM (SELECT unnest(results) AS p FROM page_envelopes WHERE collection_kind = 'invoices')
