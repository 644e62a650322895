-- reads: dim_block, dim_community_area, dim_crime_category, dim_crime_type, dim_date, clock_hours, dim_location, dim_location_type, dim_month, clock_minutes, fct_block_location_profile, crime_type_month_grid, fct_crimes, fct_hourly_crime_profile, fct_monthly_area_crimes, fct_monthly_crime_types
-- Non-null foreign keys with no parent row in their dimension.
select 'fct_crimes' as table_name, 'date_key' as column_name, cast(date_key as varchar) as value, count(*) as child_rows
from fct_crimes where date_key is not null and date_key not in (select date_key from dim_date where date_key is not null) group by date_key
union all
select 'fct_crimes' as table_name, 'time_key' as column_name, cast(time_key as varchar) as value, count(*) as child_rows
from fct_crimes where time_key is not null and time_key not in (select time_key from clock_minutes where time_key is not null) group by time_key
union all
select 'fct_crimes' as table_name, 'crime_type_key' as column_name, cast(crime_type_key as varchar) as value, count(*) as child_rows
from fct_crimes where crime_type_key is not null and crime_type_key not in (select crime_type_key from dim_crime_type where crime_type_key is not null) group by crime_type_key
union all
select 'fct_crimes' as table_name, 'location_key' as column_name, cast(location_key as varchar) as value, count(*) as child_rows
from fct_crimes where location_key is not null and location_key not in (select location_key from dim_location where location_key is not null) group by location_key
union all
select 'fct_crimes' as table_name, 'location_type_key' as column_name, cast(location_type_key as varchar) as value, count(*) as child_rows
from fct_crimes where location_type_key is not null and location_type_key not in (select location_type_key from dim_location_type where location_type_key is not null) group by location_type_key
union all
select 'fct_crimes' as table_name, 'block_key' as column_name, cast(block_key as varchar) as value, count(*) as child_rows
from fct_crimes where block_key is not null and block_key not in (select block_key from dim_block where block_key is not null) group by block_key
union all
select 'fct_monthly_crime_types' as table_name, 'month_key' as column_name, cast(month_key as varchar) as value, count(*) as child_rows
from fct_monthly_crime_types where month_key is not null and month_key not in (select month_key from dim_month where month_key is not null) group by month_key
union all
select 'fct_monthly_crime_types' as table_name, 'crime_type_key' as column_name, cast(crime_type_key as varchar) as value, count(*) as child_rows
from fct_monthly_crime_types where crime_type_key is not null and crime_type_key not in (select crime_type_key from dim_crime_type where crime_type_key is not null) group by crime_type_key
union all
select 'fct_crime_types_cumulative' as table_name, 'month_key' as column_name, cast(month_key as varchar) as value, count(*) as child_rows
from crime_type_month_grid where month_key is not null and month_key not in (select month_key from dim_month where month_key is not null) group by month_key
union all
select 'fct_crime_types_cumulative' as table_name, 'crime_type_key' as column_name, cast(crime_type_key as varchar) as value, count(*) as child_rows
from crime_type_month_grid where crime_type_key is not null and crime_type_key not in (select crime_type_key from dim_crime_type where crime_type_key is not null) group by crime_type_key
union all
select 'fct_monthly_area_crimes' as table_name, 'month_key' as column_name, cast(month_key as varchar) as value, count(*) as child_rows
from fct_monthly_area_crimes where month_key is not null and month_key not in (select month_key from dim_month where month_key is not null) group by month_key
union all
select 'fct_monthly_area_crimes' as table_name, 'community_area_key' as column_name, cast(community_area_key as varchar) as value, count(*) as child_rows
from fct_monthly_area_crimes where community_area_key is not null and community_area_key not in (select community_area_key from dim_community_area where community_area_key is not null) group by community_area_key
union all
select 'fct_monthly_area_crimes' as table_name, 'crime_category_key' as column_name, cast(crime_category_key as varchar) as value, count(*) as child_rows
from fct_monthly_area_crimes where crime_category_key is not null and crime_category_key not in (select crime_category_key from dim_crime_category where crime_category_key is not null) group by crime_category_key
union all
select 'fct_hourly_crime_profile' as table_name, 'hour_key' as column_name, cast(hour_key as varchar) as value, count(*) as child_rows
from fct_hourly_crime_profile where hour_key is not null and hour_key not in (select hour_key from clock_hours where hour_key is not null) group by hour_key
union all
select 'fct_hourly_crime_profile' as table_name, 'crime_type_key' as column_name, cast(crime_type_key as varchar) as value, count(*) as child_rows
from fct_hourly_crime_profile where crime_type_key is not null and crime_type_key not in (select crime_type_key from dim_crime_type where crime_type_key is not null) group by crime_type_key
union all
select 'fct_block_location_profile' as table_name, 'block_key' as column_name, cast(block_key as varchar) as value, count(*) as child_rows
from fct_block_location_profile where block_key is not null and block_key not in (select block_key from dim_block where block_key is not null) group by block_key
union all
select 'fct_block_location_profile' as table_name, 'location_type_key' as column_name, cast(location_type_key as varchar) as value, count(*) as child_rows
from fct_block_location_profile where location_type_key is not null and location_type_key not in (select location_type_key from dim_location_type where location_type_key is not null) group by location_type_key
