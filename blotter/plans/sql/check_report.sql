-- reads: check_unique_keys, check_not_null_columns, check_relationships, check_monthly_grain, check_monthly_reconciles, check_area_reconciles, check_hourly_reconciles, check_block_reconciles, check_shares_sum_to_one, crime_type_month_grid, fct_crimes
-- Every test with its failure count and verdict.
select check_kind, table_name, column_name, cast(failures as bigint) as failures, failures = 0 as passed from (
select 'unique' as check_kind, 'crime_reports' as table_name, 'id' as column_name, (select count(*) from check_unique_keys where table_name = 'crime_reports' and column_name = 'id') as failures
union all
select 'unique' as check_kind, 'stg_crimes' as table_name, 'crime_id' as column_name, (select count(*) from check_unique_keys where table_name = 'stg_crimes' and column_name = 'crime_id') as failures
union all
select 'unique' as check_kind, 'fct_crimes' as table_name, 'crime_id' as column_name, (select count(*) from check_unique_keys where table_name = 'fct_crimes' and column_name = 'crime_id') as failures
union all
select 'unique' as check_kind, 'dim_date' as table_name, 'date_key' as column_name, (select count(*) from check_unique_keys where table_name = 'dim_date' and column_name = 'date_key') as failures
union all
select 'unique' as check_kind, 'dim_month' as table_name, 'month_key' as column_name, (select count(*) from check_unique_keys where table_name = 'dim_month' and column_name = 'month_key') as failures
union all
select 'unique' as check_kind, 'dim_time_of_day' as table_name, 'time_key' as column_name, (select count(*) from check_unique_keys where table_name = 'dim_time_of_day' and column_name = 'time_key') as failures
union all
select 'unique' as check_kind, 'dim_hour' as table_name, 'hour_key' as column_name, (select count(*) from check_unique_keys where table_name = 'dim_hour' and column_name = 'hour_key') as failures
union all
select 'unique' as check_kind, 'dim_crime_type' as table_name, 'crime_type_key' as column_name, (select count(*) from check_unique_keys where table_name = 'dim_crime_type' and column_name = 'crime_type_key') as failures
union all
select 'unique' as check_kind, 'dim_crime_category' as table_name, 'crime_category_key' as column_name, (select count(*) from check_unique_keys where table_name = 'dim_crime_category' and column_name = 'crime_category_key') as failures
union all
select 'unique' as check_kind, 'dim_location' as table_name, 'location_key' as column_name, (select count(*) from check_unique_keys where table_name = 'dim_location' and column_name = 'location_key') as failures
union all
select 'unique' as check_kind, 'dim_location_type' as table_name, 'location_type_key' as column_name, (select count(*) from check_unique_keys where table_name = 'dim_location_type' and column_name = 'location_type_key') as failures
union all
select 'unique' as check_kind, 'dim_block' as table_name, 'block_key' as column_name, (select count(*) from check_unique_keys where table_name = 'dim_block' and column_name = 'block_key') as failures
union all
select 'unique' as check_kind, 'dim_community_area' as table_name, 'community_area_key' as column_name, (select count(*) from check_unique_keys where table_name = 'dim_community_area' and column_name = 'community_area_key') as failures
union all
select 'unique' as check_kind, 'dim_crime_type' as table_name, 'iucr' as column_name, (select count(*) from check_unique_keys where table_name = 'dim_crime_type' and column_name = 'iucr') as failures
union all
select 'unique' as check_kind, 'dim_crime_category' as table_name, 'primary_type' as column_name, (select count(*) from check_unique_keys where table_name = 'dim_crime_category' and column_name = 'primary_type') as failures
union all
select 'unique' as check_kind, 'dim_block' as table_name, 'block' as column_name, (select count(*) from check_unique_keys where table_name = 'dim_block' and column_name = 'block') as failures
union all
select 'not_null', 'crime_reports', 'id', (select sum(null_rows) from check_not_null_columns where table_name = 'crime_reports' and column_name = 'id')
union all
select 'not_null', 'stg_crimes', 'crime_id', (select sum(null_rows) from check_not_null_columns where table_name = 'stg_crimes' and column_name = 'crime_id')
union all
select 'not_null', 'stg_crimes', 'crime_date', (select sum(null_rows) from check_not_null_columns where table_name = 'stg_crimes' and column_name = 'crime_date')
union all
select 'not_null', 'stg_crimes', 'date_key', (select sum(null_rows) from check_not_null_columns where table_name = 'stg_crimes' and column_name = 'date_key')
union all
select 'not_null', 'dim_date', 'date_key', (select sum(null_rows) from check_not_null_columns where table_name = 'dim_date' and column_name = 'date_key')
union all
select 'not_null', 'dim_month', 'month_key', (select sum(null_rows) from check_not_null_columns where table_name = 'dim_month' and column_name = 'month_key')
union all
select 'not_null', 'dim_time_of_day', 'time_key', (select sum(null_rows) from check_not_null_columns where table_name = 'dim_time_of_day' and column_name = 'time_key')
union all
select 'not_null', 'dim_hour', 'hour_key', (select sum(null_rows) from check_not_null_columns where table_name = 'dim_hour' and column_name = 'hour_key')
union all
select 'not_null', 'dim_crime_type', 'crime_type_key', (select sum(null_rows) from check_not_null_columns where table_name = 'dim_crime_type' and column_name = 'crime_type_key')
union all
select 'not_null', 'dim_crime_category', 'crime_category_key', (select sum(null_rows) from check_not_null_columns where table_name = 'dim_crime_category' and column_name = 'crime_category_key')
union all
select 'not_null', 'dim_location', 'location_key', (select sum(null_rows) from check_not_null_columns where table_name = 'dim_location' and column_name = 'location_key')
union all
select 'not_null', 'dim_location_type', 'location_type_key', (select sum(null_rows) from check_not_null_columns where table_name = 'dim_location_type' and column_name = 'location_type_key')
union all
select 'not_null', 'dim_block', 'block_key', (select sum(null_rows) from check_not_null_columns where table_name = 'dim_block' and column_name = 'block_key')
union all
select 'not_null', 'dim_community_area', 'community_area_key', (select sum(null_rows) from check_not_null_columns where table_name = 'dim_community_area' and column_name = 'community_area_key')
union all
select 'not_null', 'dim_crime_type', 'iucr', (select sum(null_rows) from check_not_null_columns where table_name = 'dim_crime_type' and column_name = 'iucr')
union all
select 'not_null', 'dim_crime_category', 'primary_type', (select sum(null_rows) from check_not_null_columns where table_name = 'dim_crime_category' and column_name = 'primary_type')
union all
select 'not_null', 'dim_block', 'block', (select sum(null_rows) from check_not_null_columns where table_name = 'dim_block' and column_name = 'block')
union all
select 'not_null', 'fct_crimes', 'crime_id', (select sum(null_rows) from check_not_null_columns where table_name = 'fct_crimes' and column_name = 'crime_id')
union all
select 'not_null', 'fct_crimes', 'date_key', (select sum(null_rows) from check_not_null_columns where table_name = 'fct_crimes' and column_name = 'date_key')
union all
select 'not_null', 'fct_crimes', 'time_key', (select sum(null_rows) from check_not_null_columns where table_name = 'fct_crimes' and column_name = 'time_key')
union all
select 'not_null', 'fct_crimes', 'location_key', (select sum(null_rows) from check_not_null_columns where table_name = 'fct_crimes' and column_name = 'location_key')
union all
select 'not_null', 'fct_crimes', 'location_type_key', (select sum(null_rows) from check_not_null_columns where table_name = 'fct_crimes' and column_name = 'location_type_key')
union all
select 'not_null', 'fct_crimes', 'block_key', (select sum(null_rows) from check_not_null_columns where table_name = 'fct_crimes' and column_name = 'block_key')
union all
select 'not_null', 'fct_monthly_crime_types', 'month_key', (select sum(null_rows) from check_not_null_columns where table_name = 'fct_monthly_crime_types' and column_name = 'month_key')
union all
select 'not_null', 'fct_monthly_crime_types', 'crime_type_key', (select sum(null_rows) from check_not_null_columns where table_name = 'fct_monthly_crime_types' and column_name = 'crime_type_key')
union all
select 'not_null', 'fct_crime_types_cumulative', 'month_key', (select sum(null_rows) from check_not_null_columns where table_name = 'fct_crime_types_cumulative' and column_name = 'month_key')
union all
select 'not_null', 'fct_crime_types_cumulative', 'crime_type_key', (select sum(null_rows) from check_not_null_columns where table_name = 'fct_crime_types_cumulative' and column_name = 'crime_type_key')
union all
select 'not_null', 'fct_monthly_area_crimes', 'month_key', (select sum(null_rows) from check_not_null_columns where table_name = 'fct_monthly_area_crimes' and column_name = 'month_key')
union all
select 'not_null', 'fct_monthly_area_crimes', 'community_area_key', (select sum(null_rows) from check_not_null_columns where table_name = 'fct_monthly_area_crimes' and column_name = 'community_area_key')
union all
select 'not_null', 'fct_monthly_area_crimes', 'crime_category_key', (select sum(null_rows) from check_not_null_columns where table_name = 'fct_monthly_area_crimes' and column_name = 'crime_category_key')
union all
select 'not_null', 'fct_hourly_crime_profile', 'hour_key', (select sum(null_rows) from check_not_null_columns where table_name = 'fct_hourly_crime_profile' and column_name = 'hour_key')
union all
select 'not_null', 'fct_hourly_crime_profile', 'crime_type_key', (select sum(null_rows) from check_not_null_columns where table_name = 'fct_hourly_crime_profile' and column_name = 'crime_type_key')
union all
select 'not_null', 'fct_block_location_profile', 'block_key', (select sum(null_rows) from check_not_null_columns where table_name = 'fct_block_location_profile' and column_name = 'block_key')
union all
select 'not_null', 'fct_block_location_profile', 'location_type_key', (select sum(null_rows) from check_not_null_columns where table_name = 'fct_block_location_profile' and column_name = 'location_type_key')
union all
select 'relationships', 'fct_crimes', 'date_key', (select coalesce(sum(child_rows), 0) from check_relationships where table_name = 'fct_crimes' and column_name = 'date_key')
union all
select 'relationships', 'fct_crimes', 'time_key', (select coalesce(sum(child_rows), 0) from check_relationships where table_name = 'fct_crimes' and column_name = 'time_key')
union all
select 'relationships', 'fct_crimes', 'crime_type_key', (select coalesce(sum(child_rows), 0) from check_relationships where table_name = 'fct_crimes' and column_name = 'crime_type_key')
union all
select 'relationships', 'fct_crimes', 'location_key', (select coalesce(sum(child_rows), 0) from check_relationships where table_name = 'fct_crimes' and column_name = 'location_key')
union all
select 'relationships', 'fct_crimes', 'location_type_key', (select coalesce(sum(child_rows), 0) from check_relationships where table_name = 'fct_crimes' and column_name = 'location_type_key')
union all
select 'relationships', 'fct_crimes', 'block_key', (select coalesce(sum(child_rows), 0) from check_relationships where table_name = 'fct_crimes' and column_name = 'block_key')
union all
select 'relationships', 'fct_monthly_crime_types', 'month_key', (select coalesce(sum(child_rows), 0) from check_relationships where table_name = 'fct_monthly_crime_types' and column_name = 'month_key')
union all
select 'relationships', 'fct_monthly_crime_types', 'crime_type_key', (select coalesce(sum(child_rows), 0) from check_relationships where table_name = 'fct_monthly_crime_types' and column_name = 'crime_type_key')
union all
select 'relationships', 'fct_crime_types_cumulative', 'month_key', (select coalesce(sum(child_rows), 0) from check_relationships where table_name = 'fct_crime_types_cumulative' and column_name = 'month_key')
union all
select 'relationships', 'fct_crime_types_cumulative', 'crime_type_key', (select coalesce(sum(child_rows), 0) from check_relationships where table_name = 'fct_crime_types_cumulative' and column_name = 'crime_type_key')
union all
select 'relationships', 'fct_monthly_area_crimes', 'month_key', (select coalesce(sum(child_rows), 0) from check_relationships where table_name = 'fct_monthly_area_crimes' and column_name = 'month_key')
union all
select 'relationships', 'fct_monthly_area_crimes', 'community_area_key', (select coalesce(sum(child_rows), 0) from check_relationships where table_name = 'fct_monthly_area_crimes' and column_name = 'community_area_key')
union all
select 'relationships', 'fct_monthly_area_crimes', 'crime_category_key', (select coalesce(sum(child_rows), 0) from check_relationships where table_name = 'fct_monthly_area_crimes' and column_name = 'crime_category_key')
union all
select 'relationships', 'fct_hourly_crime_profile', 'hour_key', (select coalesce(sum(child_rows), 0) from check_relationships where table_name = 'fct_hourly_crime_profile' and column_name = 'hour_key')
union all
select 'relationships', 'fct_hourly_crime_profile', 'crime_type_key', (select coalesce(sum(child_rows), 0) from check_relationships where table_name = 'fct_hourly_crime_profile' and column_name = 'crime_type_key')
union all
select 'relationships', 'fct_block_location_profile', 'block_key', (select coalesce(sum(child_rows), 0) from check_relationships where table_name = 'fct_block_location_profile' and column_name = 'block_key')
union all
select 'relationships', 'fct_block_location_profile', 'location_type_key', (select coalesce(sum(child_rows), 0) from check_relationships where table_name = 'fct_block_location_profile' and column_name = 'location_type_key')
union all
select 'check_monthly_grain', 'fct_monthly_crime_types', cast(null as varchar), (select count(*) from check_monthly_grain)
union all
select 'check_monthly_reconciles', 'fct_monthly_crime_types', cast(null as varchar), (select count(*) from check_monthly_reconciles)
union all
select 'check_area_reconciles', 'fct_monthly_area_crimes', cast(null as varchar), (select count(*) from check_area_reconciles)
union all
select 'check_hourly_reconciles', 'fct_hourly_crime_profile', cast(null as varchar), (select count(*) from check_hourly_reconciles)
union all
select 'check_block_reconciles', 'fct_block_location_profile', cast(null as varchar), (select count(*) from check_block_reconciles)
union all
select 'check_shares_sum_to_one', 'fct_block_location_profile', cast(null as varchar), (select count(*) from check_shares_sum_to_one)
union all
select 'check_cumulative_total', 'fct_crime_types_cumulative', cast(null as varchar), (
  -- Running totals never fall, so a type's largest one is its last.
  select count(*) from (
    select crime_type_key from (
      select crime_type_key, sum(crime_count) as n from crime_type_month_grid group by crime_type_key
      union all
      select crime_type_key, -count(*) from fct_crimes group by crime_type_key
    ) both_sides group by crime_type_key having sum(n) <> 0
  ) unequal)
) t
