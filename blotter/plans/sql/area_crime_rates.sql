-- reads: fct_monthly_area_crimes, dim_crime_category
-- Yearly events per 1,000 residents, by the last census taken by that year.
with yearly as (
  select cast(month_key // 100 as integer) as year, community_area_key, crime_category_key,
    cast(sum(crime_count) as bigint) as crime_count
  from fct_monthly_area_crimes group by all
),
counted as (
  select cast(census_year as integer) as census_year, cast(community_area as integer) as area, cast(sum(population) as bigint) as population
  from census_blocks where census_year is not null and community_area is not null and population is not null group by all
)
select y.year, y.community_area_key, y.crime_category_key, c.primary_type, y.crime_count, p.population,
  case when p.population > 0 then 1000.0 * y.crime_count / p.population end as rate_per_1000
from yearly y
left join dim_crime_category c on c.crime_category_key = y.crime_category_key
left join counted p on p.area = y.community_area_key and y.community_area_key > 0
  and p.census_year = (select max(census_year) from counted where census_year <= y.year)
