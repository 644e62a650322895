-- reads: dim_block, dim_community_area, dim_crime_category, dim_crime_type, dim_date, clock_hours, dim_location, dim_location_type, dim_month, clock_minutes, fct_crimes, stg_crimes
-- Values that occur more than once in each column declared unique.
select 'crime_reports' as table_name, 'id' as column_name, cast(id as varchar) as value, count(*) as occurrences
from crime_reports where id is not null group by id having count(*) > 1
union all
select 'stg_crimes' as table_name, 'crime_id' as column_name, cast(crime_id as varchar) as value, count(*) as occurrences
from stg_crimes where crime_id is not null group by crime_id having count(*) > 1
union all
select 'fct_crimes' as table_name, 'crime_id' as column_name, cast(crime_id as varchar) as value, count(*) as occurrences
from fct_crimes where crime_id is not null group by crime_id having count(*) > 1
union all
select 'dim_date' as table_name, 'date_key' as column_name, cast(date_key as varchar) as value, count(*) as occurrences
from dim_date where date_key is not null group by date_key having count(*) > 1
union all
select 'dim_month' as table_name, 'month_key' as column_name, cast(month_key as varchar) as value, count(*) as occurrences
from dim_month where month_key is not null group by month_key having count(*) > 1
union all
select 'dim_time_of_day' as table_name, 'time_key' as column_name, cast(time_key as varchar) as value, count(*) as occurrences
from clock_minutes where time_key is not null group by time_key having count(*) > 1
union all
select 'dim_hour' as table_name, 'hour_key' as column_name, cast(hour_key as varchar) as value, count(*) as occurrences
from clock_hours where hour_key is not null group by hour_key having count(*) > 1
union all
select 'dim_crime_type' as table_name, 'crime_type_key' as column_name, cast(crime_type_key as varchar) as value, count(*) as occurrences
from dim_crime_type where crime_type_key is not null group by crime_type_key having count(*) > 1
union all
select 'dim_crime_category' as table_name, 'crime_category_key' as column_name, cast(crime_category_key as varchar) as value, count(*) as occurrences
from dim_crime_category where crime_category_key is not null group by crime_category_key having count(*) > 1
union all
select 'dim_location' as table_name, 'location_key' as column_name, cast(location_key as varchar) as value, count(*) as occurrences
from dim_location where location_key is not null group by location_key having count(*) > 1
union all
select 'dim_location_type' as table_name, 'location_type_key' as column_name, cast(location_type_key as varchar) as value, count(*) as occurrences
from dim_location_type where location_type_key is not null group by location_type_key having count(*) > 1
union all
select 'dim_block' as table_name, 'block_key' as column_name, cast(block_key as varchar) as value, count(*) as occurrences
from dim_block where block_key is not null group by block_key having count(*) > 1
union all
select 'dim_community_area' as table_name, 'community_area_key' as column_name, cast(community_area_key as varchar) as value, count(*) as occurrences
from dim_community_area where community_area_key is not null group by community_area_key having count(*) > 1
union all
select 'dim_crime_type' as table_name, 'iucr' as column_name, cast(iucr as varchar) as value, count(*) as occurrences
from dim_crime_type where iucr is not null group by iucr having count(*) > 1
union all
select 'dim_crime_category' as table_name, 'primary_type' as column_name, cast(primary_type as varchar) as value, count(*) as occurrences
from dim_crime_category where primary_type is not null group by primary_type having count(*) > 1
union all
select 'dim_block' as table_name, 'block' as column_name, cast(block as varchar) as value, count(*) as occurrences
from dim_block where block is not null group by block having count(*) > 1
