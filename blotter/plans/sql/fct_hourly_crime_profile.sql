-- reads: fct_crimes, dim_date
-- Hour x weekday profile per type over all years.
select cast(f.time_key // 100 as integer) as hour_key, f.crime_type_key, d.day_of_week, d.day_name,
  count(*) as crime_count,
  count(*) filter (where f.arrest) as arrest_count,
  count(*) filter (where f.domestic) as domestic_count
from fct_crimes f join dim_date d on d.date_key = f.date_key
group by 1, 2, 3, 4
