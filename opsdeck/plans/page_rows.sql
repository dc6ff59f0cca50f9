-- One row per distinct page, from the newest envelope that delivered it.
WITH pages AS (
    SELECT collection_id, collection_kind, fetched_at, request_seq, unnest(results) AS p FROM page_envelopes
), dp AS (
    SELECT * FROM pages
    QUALIFY row_number() OVER (PARTITION BY collection_id, p.id ORDER BY fetched_at DESC, request_seq DESC) = 1
)
SELECT collection_id, collection_kind, p.id AS page_id, p.created_time, p.last_edited_time, p.archived, p.url,
       CAST(coalesce(cardinality(p.properties), 0) AS INTEGER) AS property_count, p.cover IS NOT NULL AS has_cover
FROM dp
