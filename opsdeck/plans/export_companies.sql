-- Company name, website and prefixed number per delivered page.
SELECT p.id AS page_id, p.properties['Company Name'].title[1].plain_text AS name,
       p.properties['Website'].url AS url,
       'COM-' || CAST(p.properties['ID'].unique_id.number AS VARCHAR) AS company_id
FROM (SELECT unnest(results) AS p FROM page_envelopes WHERE collection_kind = 'companies')
