-- Every raw branch record, cleaned, with its place among the records of its id.
SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY branch_name, province, cluster_name, city_name) AS place
FROM (
    SELECT nullif(upper(branch_id), '') AS branch_id,
           array_to_string(list_transform(
               regexp_extract_all(COLUMNS(* EXCLUDE branch_id), '[\pL\pN]+|[^\pL\pN]+'),
               lambda run: upper(run[1]) || lower(run[2:])
           ), '')
    FROM (SELECT trim(COLUMNS(*), ' ') FROM bank_branch)
)
