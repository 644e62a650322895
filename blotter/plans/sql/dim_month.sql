-- reads: dim_date
-- One row per observed month.
select distinct
  cast(year * 100 + month as integer) as month_key,
  make_date(year, month, 1) as first_day_of_month,
  year, quarter, month, month_name
from dim_date
