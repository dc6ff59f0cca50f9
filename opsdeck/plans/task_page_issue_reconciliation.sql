-- Distinct task pages' tracker references checked against live issues.
WITH pages AS (
    SELECT collection_id, collection_kind, fetched_at, request_seq, unnest(results) AS p FROM page_envelopes
), dp AS (
    SELECT * FROM pages
    QUALIFY row_number() OVER (PARTITION BY collection_id, p.id ORDER BY fetched_at DESC, request_seq DESC) = 1
),
li AS (
    SELECT * FROM (SELECT * FROM tracker_issues
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC NULLS LAST,
        updated_at DESC NULLS LAST, identifier DESC NULLS LAST, title DESC NULLS LAST, description DESC NULLS LAST, url DESC NULLS LAST, team_id DESC NULLS LAST, state_id DESC NULLS LAST, cycle_id DESC NULLS LAST, project_id DESC NULLS LAST, parent_id DESC NULLS LAST, estimate DESC NULLS LAST, priority DESC NULLS LAST, priority_label DESC NULLS LAST, created_at DESC NULLS LAST, started_at DESC NULLS LAST, completed_at DESC NULLS LAST, due_date DESC NULLS LAST, _fivetran_deleted DESC NULLS LAST) = 1)
    WHERE _fivetran_deleted IS FALSE
), t AS (
    SELECT p.id AS page_id, p.properties['Issue Identifier'].rich_text[1].plain_text AS identifier,
           p.properties['Issue ID'].rich_text[1].plain_text AS issue_id
    FROM dp WHERE collection_kind = 'tasks'
)
SELECT page_id, identifier, issue_id,
       CASE WHEN coalesce(identifier, '') = '' AND coalesce(issue_id, '') = '' THEN 'no_reference'
            WHEN coalesce(identifier, '') = '' THEN 'id_only'
            WHEN NOT EXISTS (SELECT 1 FROM li WHERE li.identifier = t.identifier) THEN 'unknown_identifier'
            WHEN coalesce(issue_id, '') = '' THEN 'identifier_only'
            WHEN EXISTS (SELECT 1 FROM li WHERE li.identifier = t.identifier AND CAST(li.id AS VARCHAR) = t.issue_id) THEN 'matched'
            ELSE 'id_mismatch' END AS status
FROM t
