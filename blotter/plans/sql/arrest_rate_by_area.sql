-- reads: fct_monthly_area_crimes
-- Rates per community area as ratios of sums.
select community_area_key,
  cast(sum(crime_count) as bigint) as crime_count,
  cast(sum(arrest_count) as bigint) as arrest_count,
  cast(sum(domestic_count) as bigint) as domestic_count,
  sum(arrest_count) / sum(crime_count) as arrest_rate,
  sum(domestic_count) / sum(crime_count) as domestic_rate
from fct_monthly_area_crimes group by community_area_key
