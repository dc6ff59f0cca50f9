-- Newest live slack attachment per issue over all attachment rows.
SELECT issue_id, url AS slack_link, created_at AS slack_created_at
FROM issue_attachments WHERE _fivetran_deleted IS FALSE AND source_type = 'slack'
QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY created_at DESC NULLS LAST, url DESC NULLS LAST) = 1
