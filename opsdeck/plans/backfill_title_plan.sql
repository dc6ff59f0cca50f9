-- Book pages with a blank name and a non-blank book title, with the update body.
WITH pages AS (
    SELECT collection_id, collection_kind, fetched_at, request_seq, unnest(results) AS p FROM page_envelopes
), dp AS (
    SELECT * FROM pages
    QUALIFY row_number() OVER (PARTITION BY collection_id, p.id ORDER BY fetched_at DESC, request_seq DESC) = 1
), b AS (
    SELECT p.id AS page_id, p.properties['Name'].title[1].plain_text AS current_name,
           CASE WHEN len(p.properties['bookTitle'].rich_text) > 0 THEN p.properties['bookTitle'].rich_text[1].plain_text
                WHEN len(p.properties['bookTitle'].title) > 0 THEN p.properties['bookTitle'].title[1].plain_text END AS book_title
    FROM dp WHERE collection_kind = 'books'
)
SELECT page_id, current_name, book_title,
       json_object('properties', json_object('Name', json_object('title',
           json_array(json_object('type', 'text', 'text', json_object('content', book_title))))))::VARCHAR AS patch
FROM b WHERE coalesce(current_name, '') = '' AND book_title IS NOT NULL AND book_title <> ''
