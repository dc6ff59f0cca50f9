-- Contracts that cannot be scheduled or look wrong, with the first failing rule.
WITH c AS (SELECT DISTINCT ON (id) * FROM contracts ORDER BY id), r AS (
    SELECT id AS contract_id,
           CASE WHEN start_date IS NULL THEN 'missing_start' WHEN end_date IS NULL THEN 'missing_end'
                WHEN total_amount IS NULL THEN 'missing_amount' WHEN end_date <= start_date THEN 'end_not_after_start'
                WHEN total_amount <= 0 THEN 'non_positive_amount' END AS reason
    FROM c
)
SELECT contract_id, reason, reason = 'non_positive_amount' AS schedulable FROM r WHERE reason IS NOT NULL
