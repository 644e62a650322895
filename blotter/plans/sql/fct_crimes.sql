-- reads: stg_crimes
-- Atomic fact: keys computed from the row.
select
  crime_id, case_number, crime_date, date_key,
  cast(hour(crime_date) * 100 + minute(crime_date) as integer) as time_key,
  md5(iucr) as crime_type_key,
  md5(coalesce(beat, '') || '|' || coalesce(district, '') || '|' || coalesce(cast(ward as varchar), '')
      || '|' || coalesce(cast(community_area as varchar), '')) as location_key,
  md5(coalesce(location_description, '__UNKNOWN__')) as location_type_key,
  md5(block) as block_key,
  arrest, domestic, latitude, longitude,
  cast(1 as integer) as is_crime
from stg_crimes
