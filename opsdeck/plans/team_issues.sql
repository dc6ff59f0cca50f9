-- Team CORE's live issues in triage or in an existing cycle.
WITH st AS (SELECT s.id AS state_id, s.name, s.type FROM (SELECT unnest(states) AS s FROM tracker_teams)),
cy AS (SELECT c.id AS cycle_id, c.number, c.starts_at, c.ends_at FROM (SELECT unnest(cycles) AS c FROM tracker_teams))
SELECT i.id AS issue_id, CAST(timezone('UTC', i.created_at) AS DATE) AS created_date, i.due_date,
       CAST(timezone('UTC', i.completed_at) AS DATE) AS completed_date, i.created_at, st.name AS status,
       i.cycle_id, cy.number AS cycle_number, CAST(timezone('UTC', cy.starts_at) AS DATE) AS cycle_start_date,
       CAST(timezone('UTC', cy.ends_at) AS DATE) AS cycle_end
FROM tracker_issues i
JOIN tracker_teams t ON t.id = i.team_id AND t.key = 'CORE'
JOIN st ON st.state_id = i.state_id
LEFT JOIN cy ON cy.cycle_id = i.cycle_id
WHERE i._fivetran_deleted IS FALSE AND (st.type = 'triage' OR cy.cycle_id IS NOT NULL)
