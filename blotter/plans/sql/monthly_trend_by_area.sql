-- reads: fct_monthly_area_crimes, dim_month
-- Monthly counts per community area on a date axis.
select s.month_key, m.first_day_of_month, s.community_area_key,
  cast(sum(s.crime_count) as bigint) as crime_count,
  cast(sum(s.arrest_count) as bigint) as arrest_count
from fct_monthly_area_crimes s join dim_month m on m.month_key = s.month_key
group by 1, 2, 3
