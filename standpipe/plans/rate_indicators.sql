SELECT unnest(['Poverty inferior to $1.90 per day, Log Normal - Percent of Population',
               'Malnourished Children - Percent of children',
               'Stunting Rate of Children - Percent of age 0-5']) AS indicator
