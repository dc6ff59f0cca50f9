-- Book pages with a non-blank image URL, with the cover update body.
WITH pages AS (
    SELECT collection_id, collection_kind, fetched_at, request_seq, unnest(results) AS p FROM page_envelopes
), dp AS (
    SELECT * FROM pages
    QUALIFY row_number() OVER (PARTITION BY collection_id, p.id ORDER BY fetched_at DESC, request_seq DESC) = 1
)
SELECT * FROM (
    SELECT p.id AS page_id, p.properties['remoteImageUrl'].url AS cover_url, p.cover.external.url AS current_cover_url,
           json_object('cover', json_object('type', 'external', 'external', json_object('url', p.properties['remoteImageUrl'].url)))::VARCHAR AS patch
    FROM dp WHERE collection_kind = 'books'
) WHERE cover_url IS NOT NULL AND cover_url <> ''
