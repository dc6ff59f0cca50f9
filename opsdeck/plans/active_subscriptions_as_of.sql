-- Latest subscription versions that are active and whose period holds the report date.
WITH latest AS (
    SELECT * FROM subscription_history
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY created DESC NULLS LAST, _fivetran_start DESC NULLS LAST,
                                                       _fivetran_synced DESC NULLS LAST) = 1
)
SELECT id, customer_email, CAST(timezone('UTC', current_period_start) AS DATE) AS period_start,
       CAST(timezone('UTC', current_period_end) AS DATE) AS period_end,
       CAST(coalesce(len(items), 0) AS INTEGER) AS item_count
FROM latest
WHERE status = 'active'
  AND CURRENT_DATE BETWEEN CAST(timezone('UTC', current_period_start) AS DATE)
                       AND CAST(timezone('UTC', current_period_end) AS DATE)
