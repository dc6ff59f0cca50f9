-- Attribute rows whose value is NULL, malformed, not an array, or an empty array.
SELECT record_id, object_noun, name,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN NOT json_valid(value) THEN 'malformed'
            WHEN json_type(value) <> 'ARRAY' THEN 'not_array'
            ELSE 'empty' END AS problem
FROM crm_record_values
WHERE value IS NULL OR NOT json_valid(value)
   OR (CASE WHEN json_valid(value) THEN json_type(value) <> 'ARRAY' OR json_array_length(value) = 0 ELSE false END)
