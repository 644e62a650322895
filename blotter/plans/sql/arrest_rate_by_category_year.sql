-- reads: fct_monthly_area_crimes, dim_crime_category
-- Rates per year and current category as ratios of sums.
select cast(a.month_key // 100 as integer) as year, c.primary_type,
  cast(sum(a.crime_count) as bigint) as crime_count,
  cast(sum(a.arrest_count) as bigint) as arrest_count,
  cast(sum(a.domestic_count) as bigint) as domestic_count,
  sum(a.arrest_count) / sum(a.crime_count) as arrest_rate,
  sum(a.domestic_count) / sum(a.crime_count) as domestic_rate
from fct_monthly_area_crimes a join dim_crime_category c on c.crime_category_key = a.crime_category_key
group by 1, 2
