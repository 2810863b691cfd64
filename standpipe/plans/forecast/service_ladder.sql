WITH rungs AS (
    SELECT country, indicator, scenario, sector, access_level, year,
           max(value) FILTER (status = 'Limited') AS limited,
           max(value) FILTER (status = 'Basic') AS basic,
           max(value) FILTER (status = 'SafelyManaged') AS safely_managed
    FROM ${current_facts}
    WHERE indicator IN ${access_indicators} AND status IN ('Limited', 'Basic', 'SafelyManaged')
    GROUP BY ALL)
SELECT *, coalesce(basic, 0) + coalesce(safely_managed, 0) AS at_least_basic,
       CASE WHEN limited IS NOT NULL THEN greatest(100 - at_least_basic - limited, 0)
       END AS no_service
FROM rungs
