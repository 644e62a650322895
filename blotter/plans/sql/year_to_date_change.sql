-- reads: fct_monthly_area_crimes, dim_crime_category
-- Events from January to the latest month, per area and category, beside the same months a year earlier.
with last_month as (select max(month_key) as m from fct_monthly_area_crimes),
periods as (
  select community_area_key, crime_category_key,
    cast(coalesce(sum(crime_count) filter (where month_key between m // 100 * 100 and m), 0) as bigint) as current_count,
    cast(coalesce(sum(crime_count) filter (where month_key between m // 100 * 100 - 100 and m - 100), 0) as bigint) as previous_count
  from fct_monthly_area_crimes, last_month group by 1, 2
)
select p.community_area_key, p.crime_category_key, c.primary_type, current_count, previous_count,
  current_count - previous_count as change,
  case when previous_count > 0 then (current_count - previous_count) / previous_count end as change_rate
from periods p left join dim_crime_category c on c.crime_category_key = p.crime_category_key
where current_count + previous_count > 0
