-- Per cycle: issues planned into it, completed within it, points delivered.
WITH li AS (
    SELECT * FROM (SELECT * FROM tracker_issues
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC NULLS LAST,
        updated_at DESC NULLS LAST, identifier DESC NULLS LAST, title DESC NULLS LAST, description DESC NULLS LAST, url DESC NULLS LAST, team_id DESC NULLS LAST, state_id DESC NULLS LAST, cycle_id DESC NULLS LAST, project_id DESC NULLS LAST, parent_id DESC NULLS LAST, estimate DESC NULLS LAST, priority DESC NULLS LAST, priority_label DESC NULLS LAST, created_at DESC NULLS LAST, started_at DESC NULLS LAST, completed_at DESC NULLS LAST, due_date DESC NULLS LAST, _fivetran_deleted DESC NULLS LAST) = 1)
    WHERE _fivetran_deleted IS FALSE
), cy AS (SELECT key AS team_key, c.id AS cycle_id, c.number, c.starts_at, c.ends_at
          FROM (SELECT key, unnest(cycles) AS c FROM tracker_teams))
SELECT cy.cycle_id, cy.team_key, cy.number AS cycle_number, cy.starts_at, cy.ends_at, count(*) AS issues,
       count(*) FILTER (WHERE li.completed_at BETWEEN cy.starts_at AND cy.ends_at) AS completed,
       count(*) - count(*) FILTER (WHERE li.completed_at BETWEEN cy.starts_at AND cy.ends_at) AS carried_over,
       coalesce(sum(li.estimate) FILTER (WHERE li.completed_at BETWEEN cy.starts_at AND cy.ends_at), 0.0) AS points_completed
FROM li JOIN cy ON cy.cycle_id = li.cycle_id
GROUP BY ALL
