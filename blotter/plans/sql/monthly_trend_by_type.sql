-- reads: fct_monthly_crime_types, dim_crime_type, dim_month
-- Monthly counts per current category on a date axis.
select s.month_key, m.first_day_of_month, t.primary_type,
  cast(sum(s.crime_count) as bigint) as crime_count,
  cast(sum(s.arrest_count) as bigint) as arrest_count
from fct_monthly_crime_types s
join dim_crime_type t on t.crime_type_key = s.crime_type_key
join dim_month m on m.month_key = s.month_key
group by 1, 2, 3
