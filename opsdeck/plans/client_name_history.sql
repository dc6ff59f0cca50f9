-- Runs of equal names in each client's version history.
WITH v AS (SELECT DISTINCT * FROM work_clients WHERE updated_at IS NOT NULL),
s AS (
    SELECT *, CASE WHEN lag(1) OVER w IS NULL OR name IS DISTINCT FROM lag(name) OVER w THEN 1 ELSE 0 END AS changed
    FROM v WINDOW w AS (PARTITION BY id ORDER BY updated_at ASC NULLS FIRST, _fivetran_synced ASC NULLS FIRST, name ASC NULLS FIRST, currency ASC NULLS FIRST, is_active ASC NULLS FIRST, address ASC NULLS FIRST, _fivetran_deleted ASC NULLS FIRST)
), r AS (
    SELECT *, CAST(sum(changed) OVER (PARTITION BY id ORDER BY updated_at ASC NULLS FIRST, _fivetran_synced ASC NULLS FIRST, name ASC NULLS FIRST, currency ASC NULLS FIRST, is_active ASC NULLS FIRST, address ASC NULLS FIRST, _fivetran_deleted ASC NULLS FIRST
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS run_no
    FROM s
), g AS (
    SELECT id, run_no, any_value(name) AS name, min(updated_at) AS valid_from,
           CAST(count(*) AS INTEGER) AS versions
    FROM r GROUP BY id, run_no
)
SELECT id, run_no, name, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY run_no) AS valid_to, versions
FROM g
