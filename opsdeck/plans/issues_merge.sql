-- Stored live issues: latest delivery per issue, present only when live.
SELECT id, identifier, title, team_id, state_id, cycle_id, project_id, parent_id, estimate, priority,
       created_at, started_at, completed_at, due_date
FROM (
    SELECT * FROM tracker_issues
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC NULLS LAST,
        updated_at DESC NULLS LAST, identifier DESC NULLS LAST, title DESC NULLS LAST, description DESC NULLS LAST, url DESC NULLS LAST, team_id DESC NULLS LAST, state_id DESC NULLS LAST, cycle_id DESC NULLS LAST, project_id DESC NULLS LAST, parent_id DESC NULLS LAST, estimate DESC NULLS LAST, priority DESC NULLS LAST, priority_label DESC NULLS LAST, created_at DESC NULLS LAST, started_at DESC NULLS LAST, completed_at DESC NULLS LAST, due_date DESC NULLS LAST, _fivetran_deleted DESC NULLS LAST) = 1
)
WHERE _fivetran_deleted IS FALSE
