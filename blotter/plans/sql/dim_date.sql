-- reads: stg_crimes
-- One calendar row per observed day.
select
  cast(year(d) * 10000 + month(d) * 100 + day(d) as integer) as date_key,
  d as full_date,
  cast(year(d) as integer) as year,
  cast(quarter(d) as integer) as quarter,
  cast(month(d) as integer) as month,
  strftime(d, '%B') as month_name,
  cast(day(d) as integer) as day_of_month,
  cast(isodow(d) as integer) as day_of_week,
  strftime(d, '%A') as day_name,
  isodow(d) in (6, 7) as is_weekend
from (select distinct cast(crime_date as date) as d from stg_crimes) days
