-- reads: fct_monthly_crime_types, fct_crimes
-- The events behind the largest monthly type cell.
select c.month_key, c.crime_type_key, f.crime_id, f.case_number, f.crime_date, f.block_key,
       f.location_type_key, f.arrest, f.domestic
from (select month_key, crime_type_key from fct_monthly_crime_types where crime_type_key is not null
      order by crime_count desc, month_key, crime_type_key limit 1) c
join fct_crimes f on f.crime_type_key = c.crime_type_key and cast(f.date_key // 100 as integer) = c.month_key
