-- Time entry rows that break a basic expectation, with the first failing rule.
SELECT id, updated_at, _fivetran_synced, reason FROM (
    SELECT *, CASE WHEN updated_at IS NULL THEN 'missing_updated_at'
                   WHEN _fivetran_deleted IS NULL THEN 'null_deleted_flag'
                   WHEN hours < 0 THEN 'negative_hours'
                   WHEN rounded_hours IS NULL THEN 'missing_rounded_hours'
                   WHEN external_reference IS NOT NULL AND NOT json_valid(external_reference) THEN 'malformed_reference'
              END AS reason
    FROM time_entries
) WHERE reason IS NOT NULL
