-- Per export file: validity, automation and node counts, and the earliest identical earlier file.
WITH f AS (
    SELECT *, CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.zaps') = 'ARRAY', false) ELSE false END AS valid
    FROM automation_exports
), z AS (
    SELECT file_name, unnest(json_extract(body, '$.zaps[*]')) AS zap FROM f WHERE valid
), n AS (
    SELECT file_name, count(*) AS zaps,
           sum(CASE json_type(zap, '$.nodes') WHEN 'OBJECT' THEN json_array_length(json_keys(zap, '$.nodes'))
                                               WHEN 'ARRAY' THEN json_array_length(zap, '$.nodes') ELSE 0 END) AS nodes
    FROM z GROUP BY file_name
), firsts AS (
    SELECT body, arg_min(file_name, (exported_at, file_name)) AS first_file FROM automation_exports GROUP BY body
)
SELECT f.file_name, f.exported_at, f.valid,
       CAST(CASE WHEN f.valid THEN coalesce(n.zaps, 0) END AS INTEGER) AS zaps,
       CAST(CASE WHEN f.valid THEN coalesce(n.nodes, 0) END AS INTEGER) AS nodes,
       CASE WHEN fi.first_file <> f.file_name THEN fi.first_file END AS duplicate_of, f.size_bytes AS bytes
FROM f LEFT JOIN n USING (file_name) JOIN firsts fi ON fi.body = f.body
