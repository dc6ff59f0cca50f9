-- The ten clients with most hours over current live time entries.
WITH cur AS (
    SELECT * FROM time_entries WHERE _fivetran_deleted IS FALSE
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, _fivetran_synced DESC NULLS LAST,
        client_id DESC NULLS LAST, rounded_hours DESC NULLS LAST) = 1
), client AS (
    SELECT * FROM work_clients
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, _fivetran_synced DESC NULLS LAST,
        name DESC NULLS LAST, currency DESC NULLS LAST, is_active DESC NULLS LAST, address DESC NULLS LAST, _fivetran_deleted DESC NULLS LAST) = 1
), per AS (
    SELECT client_id, coalesce(sum(rounded_hours), 0.0) AS hours FROM cur GROUP BY client_id
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY hours DESC, client_id ASC) AS INTEGER) AS rank, * FROM per
)
SELECT r.rank, r.client_id, c.name AS client_name, r.hours, r.hours / (SELECT sum(rounded_hours) FROM cur) AS share
FROM ranked r LEFT JOIN client c ON c.id = r.client_id
WHERE r.rank <= 10
