-- reads: dim_crime_type, fct_monthly_crime_types, fct_hourly_crime_profile, fct_crimes
-- Per type: events in the monthly snapshot, the hourly profile and the atomic fact.
select t.crime_type_key, t.iucr,
  cast(coalesce((select sum(crime_count) from fct_monthly_crime_types m where m.crime_type_key = t.crime_type_key), 0) as bigint) as monthly_crimes,
  cast(coalesce((select sum(crime_count) from fct_hourly_crime_profile h where h.crime_type_key = t.crime_type_key), 0) as bigint) as hourly_crimes,
  cast((select count(*) from fct_crimes f where f.crime_type_key = t.crime_type_key) as bigint) as atomic_crimes
from dim_crime_type t
