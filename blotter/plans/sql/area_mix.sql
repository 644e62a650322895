-- reads: fct_monthly_area_crimes, dim_crime_category
-- Violent-category share per community area.
select a.community_area_key,
  cast(sum(a.crime_count) as bigint) as crime_count,
  cast(sum(case when c.primary_type in ('HOMICIDE', 'SEXUAL ASSAULT', 'ROBBERY', 'BATTERY', 'ASSAULT')
                then a.crime_count else 0 end) as bigint) as set_count,
  sum(case when c.primary_type in ('HOMICIDE', 'SEXUAL ASSAULT', 'ROBBERY', 'BATTERY', 'ASSAULT')
           then a.crime_count else 0 end) / sum(a.crime_count) as set_share
from fct_monthly_area_crimes a left join dim_crime_category c on c.crime_category_key = a.crime_category_key
group by 1
