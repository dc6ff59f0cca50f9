-- Crosswalk companies mapped to two or more tracker projects.
SELECT attio_company_id AS company_id, count(DISTINCT linear_project_id) AS projects,
       list_sort(list(DISTINCT linear_project_id) FILTER (WHERE linear_project_id IS NOT NULL)) AS project_ids,
       count(*) AS rows
FROM account_links WHERE attio_company_id IS NOT NULL
GROUP BY attio_company_id HAVING count(DISTINCT linear_project_id) >= 2
