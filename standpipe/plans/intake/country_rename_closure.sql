WITH RECURSIVE renames AS (
    SELECT code, label FROM ${labels_in_force} WHERE kind = 'country' AND label <> code),
walks AS (
    SELECT DISTINCT old_name, old_name AS reached, [old_name] AS seen
    FROM country_lookup WHERE old_name IS NOT NULL
    UNION ALL
    SELECT old_name, label, list_append(seen, label)
    FROM walks JOIN renames ON code = reached
    WHERE NOT list_contains(seen, label))
SELECT old_name, max(reached) FILTER (code IS NULL) AS final_name,
       (max(len(seen) - 1) FILTER (code IS NULL))::INT AS hops,
       count(*) = count(code) AS in_loop
FROM walks LEFT JOIN renames ON code = reached
GROUP BY old_name
