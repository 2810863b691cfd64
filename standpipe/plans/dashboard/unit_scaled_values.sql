SELECT fact_id, indicator, unit,
       (CASE WHEN unit ILIKE '%million%' THEN 1000000
             WHEN unit ILIKE '%billion%' THEN 1000000000
             WHEN unit ILIKE '%thousand%' THEN 1000 ELSE 1 END)::BIGINT AS multiplier,
       value * multiplier AS scaled_value
FROM forecast_facts
