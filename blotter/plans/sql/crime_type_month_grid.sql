-- reads: fct_monthly_crime_types, dim_month, dim_crime_type
-- Dense observed-month x current-type grid, zero-filled.
select m.month_key, cast(m.year as integer) as year, t.crime_type_key,
  cast(coalesce(s.crime_count, 0) as bigint) as crime_count,
  cast(coalesce(s.arrest_count, 0) as bigint) as arrest_count,
  cast(coalesce(s.domestic_count, 0) as bigint) as domestic_count
from dim_month m cross join dim_crime_type t
left join fct_monthly_crime_types s on s.month_key = m.month_key and s.crime_type_key = t.crime_type_key
