SELECT country, indicator, scenario, sector, access_level, year,
       CASE WHEN bool_or(value NOT BETWEEN 0 AND 100) THEN 'out_of_range'
            WHEN sum(value) > 100.5 THEN 'over_total'
            WHEN NOT list_has_all(list(status), ['Basic', 'SafelyManaged']) THEN 'missing_status'
       END AS problem,
       count(*)::INT AS statuses, sum(value) AS total, max(value) AS max_value
FROM ${current_facts}
WHERE indicator IN ${access_indicators}
GROUP BY ALL
HAVING problem IS NOT NULL
