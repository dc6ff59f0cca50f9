-- Tracker issue identifier and id text per delivered task page.
SELECT p.id AS page_id, p.properties['Issue Identifier'].rich_text[1].plain_text AS identifier,
       p.properties['Issue ID'].rich_text[1].plain_text AS issue_id
FROM (SELECT unnest(results) AS p FROM page_envelopes WHERE collection_kind = 'tasks')
