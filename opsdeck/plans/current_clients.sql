-- Newest version of every client, deleted or not.
SELECT id, name, currency, is_active, updated_at, _fivetran_deleted AS deleted
FROM work_clients
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, _fivetran_synced DESC NULLS LAST,
        name DESC NULLS LAST, currency DESC NULLS LAST, is_active DESC NULLS LAST, address DESC NULLS LAST, _fivetran_deleted DESC NULLS LAST) = 1
