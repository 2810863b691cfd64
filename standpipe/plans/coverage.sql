-- The current basic plus safely managed share. `service` is the indicator's own sector.
SELECT country, indicator, split_part(indicator, ' ', 1) AS service, scenario, sector,
       access_level, is_baseline, year, sum(value) AS coverage
FROM ${current_facts}
WHERE indicator IN ${access_indicators} AND status IN ('Basic', 'SafelyManaged')
GROUP BY ALL
