-- reads: dim_block, dim_community_area, dim_crime_category, dim_crime_type, dim_date, clock_hours, dim_location, dim_location_type, dim_month, clock_minutes, fct_block_location_profile, crime_type_month_grid, fct_crimes, fct_hourly_crime_profile, fct_monthly_area_crimes, fct_monthly_crime_types, stg_crimes
-- Null count of each column declared not null.
select 'crime_reports' as table_name, 'id' as column_name, cast(count(*) filter (where id is null) as bigint) as null_rows from crime_reports
union all
select 'stg_crimes' as table_name, 'crime_id' as column_name, cast(count(*) filter (where crime_id is null) as bigint) as null_rows from stg_crimes
union all
select 'stg_crimes' as table_name, 'crime_date' as column_name, cast(count(*) filter (where crime_date is null) as bigint) as null_rows from stg_crimes
union all
select 'stg_crimes' as table_name, 'date_key' as column_name, cast(count(*) filter (where date_key is null) as bigint) as null_rows from stg_crimes
union all
select 'dim_date' as table_name, 'date_key' as column_name, cast(count(*) filter (where date_key is null) as bigint) as null_rows from dim_date
union all
select 'dim_month' as table_name, 'month_key' as column_name, cast(count(*) filter (where month_key is null) as bigint) as null_rows from dim_month
union all
select 'dim_time_of_day' as table_name, 'time_key' as column_name, cast(count(*) filter (where time_key is null) as bigint) as null_rows from clock_minutes
union all
select 'dim_hour' as table_name, 'hour_key' as column_name, cast(count(*) filter (where hour_key is null) as bigint) as null_rows from clock_hours
union all
select 'dim_crime_type' as table_name, 'crime_type_key' as column_name, cast(count(*) filter (where crime_type_key is null) as bigint) as null_rows from dim_crime_type
union all
select 'dim_crime_category' as table_name, 'crime_category_key' as column_name, cast(count(*) filter (where crime_category_key is null) as bigint) as null_rows from dim_crime_category
union all
select 'dim_location' as table_name, 'location_key' as column_name, cast(count(*) filter (where location_key is null) as bigint) as null_rows from dim_location
union all
select 'dim_location_type' as table_name, 'location_type_key' as column_name, cast(count(*) filter (where location_type_key is null) as bigint) as null_rows from dim_location_type
union all
select 'dim_block' as table_name, 'block_key' as column_name, cast(count(*) filter (where block_key is null) as bigint) as null_rows from dim_block
union all
select 'dim_community_area' as table_name, 'community_area_key' as column_name, cast(count(*) filter (where community_area_key is null) as bigint) as null_rows from dim_community_area
union all
select 'dim_crime_type' as table_name, 'iucr' as column_name, cast(count(*) filter (where iucr is null) as bigint) as null_rows from dim_crime_type
union all
select 'dim_crime_category' as table_name, 'primary_type' as column_name, cast(count(*) filter (where primary_type is null) as bigint) as null_rows from dim_crime_category
union all
select 'dim_block' as table_name, 'block' as column_name, cast(count(*) filter (where block is null) as bigint) as null_rows from dim_block
union all
select 'fct_crimes' as table_name, 'crime_id' as column_name, cast(count(*) filter (where crime_id is null) as bigint) as null_rows from fct_crimes
union all
select 'fct_crimes' as table_name, 'date_key' as column_name, cast(count(*) filter (where date_key is null) as bigint) as null_rows from fct_crimes
union all
select 'fct_crimes' as table_name, 'time_key' as column_name, cast(count(*) filter (where time_key is null) as bigint) as null_rows from fct_crimes
union all
select 'fct_crimes' as table_name, 'location_key' as column_name, cast(count(*) filter (where location_key is null) as bigint) as null_rows from fct_crimes
union all
select 'fct_crimes' as table_name, 'location_type_key' as column_name, cast(count(*) filter (where location_type_key is null) as bigint) as null_rows from fct_crimes
union all
select 'fct_crimes' as table_name, 'block_key' as column_name, cast(count(*) filter (where block_key is null) as bigint) as null_rows from fct_crimes
union all
select 'fct_monthly_crime_types' as table_name, 'month_key' as column_name, cast(count(*) filter (where month_key is null) as bigint) as null_rows from fct_monthly_crime_types
union all
select 'fct_monthly_crime_types' as table_name, 'crime_type_key' as column_name, cast(count(*) filter (where crime_type_key is null) as bigint) as null_rows from fct_monthly_crime_types
union all
select 'fct_crime_types_cumulative' as table_name, 'month_key' as column_name, cast(count(*) filter (where month_key is null) as bigint) as null_rows from crime_type_month_grid
union all
select 'fct_crime_types_cumulative' as table_name, 'crime_type_key' as column_name, cast(count(*) filter (where crime_type_key is null) as bigint) as null_rows from crime_type_month_grid
union all
select 'fct_monthly_area_crimes' as table_name, 'month_key' as column_name, cast(count(*) filter (where month_key is null) as bigint) as null_rows from fct_monthly_area_crimes
union all
select 'fct_monthly_area_crimes' as table_name, 'community_area_key' as column_name, cast(count(*) filter (where community_area_key is null) as bigint) as null_rows from fct_monthly_area_crimes
union all
select 'fct_monthly_area_crimes' as table_name, 'crime_category_key' as column_name, cast(count(*) filter (where crime_category_key is null) as bigint) as null_rows from fct_monthly_area_crimes
union all
select 'fct_hourly_crime_profile' as table_name, 'hour_key' as column_name, cast(count(*) filter (where hour_key is null) as bigint) as null_rows from fct_hourly_crime_profile
union all
select 'fct_hourly_crime_profile' as table_name, 'crime_type_key' as column_name, cast(count(*) filter (where crime_type_key is null) as bigint) as null_rows from fct_hourly_crime_profile
union all
select 'fct_block_location_profile' as table_name, 'block_key' as column_name, cast(count(*) filter (where block_key is null) as bigint) as null_rows from fct_block_location_profile
union all
select 'fct_block_location_profile' as table_name, 'location_type_key' as column_name, cast(count(*) filter (where location_type_key is null) as bigint) as null_rows from fct_block_location_profile
