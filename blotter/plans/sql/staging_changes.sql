-- reads:
-- How many dated landing values each staging rule changes, per text column.
select 'case_number' as column_name,
  count(*) filter (where case_number is not null and trim(case_number, ' ') <> case_number and trim(case_number, ' ') <> '') as trimmed,
  count(*) filter (where case_number is not null and trim(case_number, ' ') = '') as blanked,
  cast(0 as bigint) as recased
from crime_reports where crime_date is not null
union all
select 'block' as column_name,
  count(*) filter (where block is not null and trim(block, ' ') <> block and trim(block, ' ') <> '') as trimmed,
  count(*) filter (where block is not null and trim(block, ' ') = '') as blanked,
  cast(0 as bigint) as recased
from crime_reports where crime_date is not null
union all
select 'iucr' as column_name,
  count(*) filter (where iucr is not null and trim(iucr, ' ') <> iucr and trim(iucr, ' ') <> '') as trimmed,
  count(*) filter (where iucr is not null and trim(iucr, ' ') = '') as blanked,
  cast(0 as bigint) as recased
from crime_reports where crime_date is not null
union all
select 'beat' as column_name,
  count(*) filter (where beat is not null and trim(beat, ' ') <> beat and trim(beat, ' ') <> '') as trimmed,
  count(*) filter (where beat is not null and trim(beat, ' ') = '') as blanked,
  cast(0 as bigint) as recased
from crime_reports where crime_date is not null
union all
select 'district' as column_name,
  count(*) filter (where district is not null and trim(district, ' ') <> district and trim(district, ' ') <> '') as trimmed,
  count(*) filter (where district is not null and trim(district, ' ') = '') as blanked,
  cast(0 as bigint) as recased
from crime_reports where crime_date is not null
union all
select 'fbi_code' as column_name,
  count(*) filter (where fbi_code is not null and trim(fbi_code, ' ') <> fbi_code and trim(fbi_code, ' ') <> '') as trimmed,
  count(*) filter (where fbi_code is not null and trim(fbi_code, ' ') = '') as blanked,
  cast(0 as bigint) as recased
from crime_reports where crime_date is not null
union all
select 'primary_type' as column_name,
  count(*) filter (where primary_type is not null and trim(primary_type, ' ') <> primary_type and trim(primary_type, ' ') <> '') as trimmed,
  count(*) filter (where primary_type is not null and trim(primary_type, ' ') = '') as blanked,
  cast(count(*) filter (where trim(primary_type, ' ') <> '' and upper(trim(primary_type, ' ')) <> trim(primary_type, ' ')) as bigint) as recased
from crime_reports where crime_date is not null
union all
select 'description' as column_name,
  count(*) filter (where description is not null and trim(description, ' ') <> description and trim(description, ' ') <> '') as trimmed,
  count(*) filter (where description is not null and trim(description, ' ') = '') as blanked,
  cast(count(*) filter (where trim(description, ' ') <> '' and upper(trim(description, ' ')) <> trim(description, ' ')) as bigint) as recased
from crime_reports where crime_date is not null
union all
select 'location_description' as column_name,
  count(*) filter (where location_description is not null and trim(location_description, ' ') <> location_description and trim(location_description, ' ') <> '') as trimmed,
  count(*) filter (where location_description is not null and trim(location_description, ' ') = '') as blanked,
  cast(count(*) filter (where trim(location_description, ' ') <> '' and upper(trim(location_description, ' ')) <> trim(location_description, ' ')) as bigint) as recased
from crime_reports where crime_date is not null
