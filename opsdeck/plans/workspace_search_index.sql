-- How often each word stands in each live issue and workspace page.
WITH issue AS (
    SELECT * FROM tracker_issues
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC NULLS LAST,
        updated_at DESC NULLS LAST, identifier DESC NULLS LAST, title DESC NULLS LAST, description DESC NULLS LAST, url DESC NULLS LAST, team_id DESC NULLS LAST, state_id DESC NULLS LAST, cycle_id DESC NULLS LAST, project_id DESC NULLS LAST, parent_id DESC NULLS LAST, estimate DESC NULLS LAST, priority DESC NULLS LAST, priority_label DESC NULLS LAST, created_at DESC NULLS LAST, started_at DESC NULLS LAST, completed_at DESC NULLS LAST, due_date DESC NULLS LAST, _fivetran_deleted DESC NULLS LAST) = 1
), delivered AS (SELECT collection_id, fetched_at, request_seq, unnest(results) AS p FROM page_envelopes
), latest AS (
    SELECT * FROM delivered
    QUALIFY row_number() OVER (PARTITION BY collection_id, p.id ORDER BY fetched_at DESC, request_seq DESC) = 1
), page AS (SELECT collection_id, p.id AS page_id, unnest(map_values(p.properties)) AS v FROM latest
), texts AS (
    SELECT 'issue' AS source, CAST(id AS VARCHAR) AS record_id, unnest([title, description]) AS text FROM issue WHERE _fivetran_deleted IS FALSE
    UNION ALL
    SELECT collection_id, page_id, unnest([array_to_string([f.plain_text FOR f IN v.title], ''), array_to_string([f.plain_text FOR f IN v.rich_text], '')])
    FROM page
), words AS (SELECT source, record_id, unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{N}]+')) AS word FROM texts)
SELECT lower(word) AS word, source, record_id, count(*) AS occurrences
FROM words WHERE regexp_matches(word, '[\p{L}\p{N}]') GROUP BY ALL
