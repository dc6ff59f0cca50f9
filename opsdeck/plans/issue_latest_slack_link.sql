-- Each live issue with its newest live slack attachment.
WITH li AS (
    SELECT * FROM tracker_issues
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC NULLS LAST,
        updated_at DESC NULLS LAST, identifier DESC NULLS LAST, title DESC NULLS LAST, description DESC NULLS LAST, url DESC NULLS LAST, team_id DESC NULLS LAST, state_id DESC NULLS LAST, cycle_id DESC NULLS LAST, project_id DESC NULLS LAST, parent_id DESC NULLS LAST, estimate DESC NULLS LAST, priority DESC NULLS LAST, priority_label DESC NULLS LAST, created_at DESC NULLS LAST, started_at DESC NULLS LAST, completed_at DESC NULLS LAST, due_date DESC NULLS LAST, _fivetran_deleted DESC NULLS LAST) = 1
), cand AS (
    SELECT issue_id, url, created_at,
           row_number() OVER (PARTITION BY issue_id ORDER BY created_at DESC NULLS LAST, url DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY issue_id) AS n
    FROM issue_attachments WHERE _fivetran_deleted IS FALSE AND source_type = 'slack'
)
SELECT li.id AS issue_id, li.identifier, c.url AS slack_link, c.created_at AS slack_created_at,
       coalesce(c.n, 0) AS slack_attachments
FROM li LEFT JOIN cand c ON c.issue_id = li.id AND c.rn = 1
WHERE li._fivetran_deleted IS FALSE
