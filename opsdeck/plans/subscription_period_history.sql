-- Every billing period each subscription has had.
SELECT id AS subscription_id, period_start, period_end, customer_id, customer_email, status,
       CAST(coalesce(len(items), 0) AS INTEGER) AS item_count
FROM (SELECT *, CAST(timezone('UTC', current_period_start) AS DATE) AS period_start, CAST(timezone('UTC', current_period_end) AS DATE) AS period_end FROM subscription_history
    QUALIFY row_number() OVER (PARTITION BY id, CAST(timezone('UTC', current_period_start) AS DATE) ORDER BY created DESC NULLS LAST, _fivetran_start DESC NULLS LAST,
                                                            _fivetran_synced DESC NULLS LAST) = 1)
