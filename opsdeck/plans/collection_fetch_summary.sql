-- Paging health per collection.
WITH env AS (
    SELECT collection_id, max(collection_kind) AS collection_kind, count(*) AS envelopes,
           CAST(coalesce(sum(len(results)), 0) AS BIGINT) AS pages,
           count(*) FILTER (WHERE has_more AND (next_cursor IS NULL OR next_cursor = '')) AS broken_cursors,
           count(*) FILTER (WHERE NOT has_more) AS final_envelopes, max(fetched_at) AS last_fetched_at
    FROM page_envelopes GROUP BY collection_id
), ids AS (
    SELECT collection_id, count(DISTINCT p.id) AS distinct_pages
    FROM (SELECT collection_id, unnest(results) AS p FROM page_envelopes) GROUP BY collection_id
)
SELECT e.collection_id, e.collection_kind, e.envelopes, e.pages, coalesce(i.distinct_pages, 0) AS distinct_pages,
       e.pages - coalesce(i.distinct_pages, 0) AS repeated_pages, e.broken_cursors, e.final_envelopes, e.last_fetched_at
FROM env e LEFT JOIN ids i USING (collection_id)
