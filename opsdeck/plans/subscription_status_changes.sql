-- First version and every status change of each subscription.
WITH v AS (SELECT DISTINCT * FROM subscription_history WHERE _fivetran_start IS NOT NULL),
s AS (
    SELECT id, _fivetran_start, status,
           lag(status) OVER (PARTITION BY id ORDER BY _fivetran_start ASC NULLS FIRST, _fivetran_synced ASC NULLS FIRST, status ASC NULLS FIRST, customer_id ASC NULLS FIRST, customer_email ASC NULLS FIRST, created ASC NULLS FIRST, current_period_start ASC NULLS FIRST, current_period_end ASC NULLS FIRST, cancel_at_period_end ASC NULLS FIRST, canceled_at ASC NULLS FIRST, _fivetran_end ASC NULLS FIRST, _fivetran_active ASC NULLS FIRST) AS from_status,
           CAST(row_number() OVER (PARTITION BY id ORDER BY _fivetran_start ASC NULLS FIRST, _fivetran_synced ASC NULLS FIRST, status ASC NULLS FIRST, customer_id ASC NULLS FIRST, customer_email ASC NULLS FIRST, created ASC NULLS FIRST, current_period_start ASC NULLS FIRST, current_period_end ASC NULLS FIRST, cancel_at_period_end ASC NULLS FIRST, canceled_at ASC NULLS FIRST, _fivetran_end ASC NULLS FIRST, _fivetran_active ASC NULLS FIRST) AS INTEGER) AS version_no
    FROM v
)
SELECT id AS subscription_id, _fivetran_start AS changed_at, from_status, status AS to_status, version_no
FROM s WHERE version_no = 1 OR status IS DISTINCT FROM from_status
