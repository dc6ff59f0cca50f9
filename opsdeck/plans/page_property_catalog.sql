-- Property names and types per collection with the share of pages carrying each.
WITH pages AS (
    SELECT collection_id, collection_kind, fetched_at, request_seq, unnest(results) AS p FROM page_envelopes
), dp AS (
    SELECT * FROM pages
    QUALIFY row_number() OVER (PARTITION BY collection_id, p.id ORDER BY fetched_at DESC, request_seq DESC) = 1
),
tot AS (SELECT collection_id, count(*) AS total FROM dp GROUP BY collection_id),
kv AS (SELECT collection_id, collection_kind, unnest(map_entries(p.properties)) AS e FROM dp)
SELECT kv.collection_id, max(kv.collection_kind) AS collection_kind, e.key AS property, e.value.type AS type,
       count(*) AS pages, count(*) / max(tot.total) AS share
FROM kv JOIN tot USING (collection_id)
GROUP BY kv.collection_id, e.key, e.value.type
