-- Every property of every distinct page as one typed row.
WITH pages AS (
    SELECT collection_id, collection_kind, fetched_at, request_seq, unnest(results) AS p FROM page_envelopes
), dp AS (
    SELECT * FROM pages
    QUALIFY row_number() OVER (PARTITION BY collection_id, p.id ORDER BY fetched_at DESC, request_seq DESC) = 1
), kv AS (SELECT collection_id, p.id AS page_id, unnest(map_entries(p.properties)) AS e FROM dp)
SELECT collection_id, page_id, e.key AS property, e.value.type AS type,
       CASE WHEN len(e.value.rich_text) > 0 THEN e.value.rich_text[1].plain_text
            WHEN len(e.value.title) > 0 THEN e.value.title[1].plain_text END AS text,
       CAST(coalesce(len(e.value.title), 0) + coalesce(len(e.value.rich_text), 0) AS INTEGER) AS fragments,
       e.value.url AS url, e.value.email AS email, e.value.number AS number, e.value.date.start AS date_start,
       e.value.date."end" AS date_end, e.value.unique_id.number AS unique_number
FROM kv
