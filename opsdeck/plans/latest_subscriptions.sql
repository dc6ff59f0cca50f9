-- Current version of every subscription.
SELECT id, customer_id, customer_email, status, created, current_period_start, current_period_end,
       cancel_at_period_end, canceled_at, CAST(coalesce(len(items), 0) AS INTEGER) AS item_count, _fivetran_start
FROM subscription_history
QUALIFY row_number() OVER (PARTITION BY id ORDER BY created DESC NULLS LAST, _fivetran_start DESC NULLS LAST,
                                                   _fivetran_synced DESC NULLS LAST) = 1
