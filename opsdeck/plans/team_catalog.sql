-- Workflow states and cycles of every team, one row each.
SELECT 'state' AS kind, id AS team_id, key AS team_key, s.id AS item_id, s.name AS name, s.type AS state_type,
       s.position AS position, CAST(NULL AS BIGINT) AS cycle_number, CAST(NULL AS TIMESTAMPTZ) AS starts_at,
       CAST(NULL AS TIMESTAMPTZ) AS ends_at
FROM (SELECT id, key, unnest(states) AS s FROM tracker_teams)
UNION ALL
SELECT 'cycle', id, key, c.id, c.name, NULL, NULL, c.number, c.starts_at, c.ends_at
FROM (SELECT id, key, unnest(cycles) AS c FROM tracker_teams)
