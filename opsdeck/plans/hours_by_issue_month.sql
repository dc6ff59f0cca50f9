-- Hours per matched live issue and calendar month of the work.
WITH cur AS (
    SELECT * FROM time_entries WHERE _fivetran_deleted IS FALSE
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, _fivetran_synced DESC NULLS LAST,
        spent_date DESC NULLS LAST, rounded_hours DESC NULLS LAST,
        external_reference DESC NULLS LAST) = 1
), li AS (
    SELECT * FROM (SELECT * FROM tracker_issues
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC NULLS LAST, updated_at DESC NULLS LAST,
            identifier DESC NULLS LAST, title DESC NULLS LAST, description DESC NULLS LAST, url DESC NULLS LAST,
            team_id DESC NULLS LAST, state_id DESC NULLS LAST, cycle_id DESC NULLS LAST, project_id DESC NULLS LAST,
            parent_id DESC NULLS LAST, estimate DESC NULLS LAST, priority DESC NULLS LAST, priority_label DESC NULLS LAST,
            created_at DESC NULLS LAST, started_at DESC NULLS LAST, completed_at DESC NULLS LAST, due_date DESC NULLS LAST,
            _fivetran_deleted DESC NULLS LAST) = 1)
    WHERE _fivetran_deleted IS FALSE
), ref AS (
    SELECT id, external_reference,
           CASE WHEN json_valid(external_reference)
                 AND json_type(external_reference, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                THEN json_extract_string(external_reference, '$.id') END AS issue_ref
    FROM cur
), refs AS (
    SELECT r.id AS time_entry_id, r.issue_ref,
           CASE WHEN r.external_reference IS NULL THEN 'none' WHEN r.issue_ref IS NULL THEN 'invalid'
                WHEN m.issue_id IS NOT NULL THEN 'matched' ELSE 'unmatched' END AS ref_status,
           m.issue_id
    FROM ref r LEFT JOIN (SELECT identifier, min(id) AS issue_id FROM li GROUP BY identifier) m ON m.identifier = r.issue_ref
),
hrs AS (SELECT * FROM cur), per AS (
    SELECT refs.issue_id, CAST(date_trunc('month', h.spent_date) AS DATE) AS month, count(*) AS entries,
           coalesce(sum(h.rounded_hours), 0.0) AS hours
    FROM refs JOIN hrs h ON h.id = refs.time_entry_id WHERE refs.ref_status = 'matched' GROUP BY ALL
)
SELECT per.issue_id, li.identifier, per.month, per.entries, per.hours FROM per LEFT JOIN li ON li.id = per.issue_id
