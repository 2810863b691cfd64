SELECT unnest(['Water Services, Access, percent of population',
               'Sanitation Services, Access, percent of population']) AS indicator
