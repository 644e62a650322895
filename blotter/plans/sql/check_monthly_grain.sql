-- reads: fct_monthly_crime_types
-- Composite keys of the monthly snapshot found on more than one row.
select month_key, crime_type_key, count(*) as n
from fct_monthly_crime_types group by month_key, crime_type_key having count(*) > 1
