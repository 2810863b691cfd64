SELECT make_timestamp(epoch_us(exported_at))::DATE AS export_day, indicator, count(*) AS facts,
       count(*) - count(value) AS null_values, count(*) FILTER (value = 0) AS zero_values,
       count(*) FILTER (delay > 86400) AS late_facts, floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT *, (epoch_us(loaded_at) - epoch_us(exported_at)) / 1e6 AS delay FROM forecast_facts)
GROUP BY ALL
