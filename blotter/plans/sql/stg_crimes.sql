-- reads: crime_reports
-- Staged events: codes trimmed of U+0020 and blanked, labels also upper-cased,
-- undated rows dropped, date key appended.
select
  id as crime_id,
  nullif(trim(case_number, ' '), '') as case_number,
  crime_date,
  nullif(trim(block, ' '), '') as block,
  nullif(trim(iucr, ' '), '') as iucr,
  upper(nullif(trim(primary_type, ' '), '')) as primary_type,
  upper(nullif(trim(description, ' '), '')) as description,
  upper(nullif(trim(location_description, ' '), '')) as location_description,
  arrest, domestic,
  nullif(trim(beat, ' '), '') as beat,
  nullif(trim(district, ' '), '') as district,
  ward, community_area,
  nullif(trim(fbi_code, ' '), '') as fbi_code,
  x_coordinate, y_coordinate, year, updated_on, latitude, longitude,
  cast(year(crime_date) * 10000 + month(crime_date) * 100 + day(crime_date) as integer) as date_key
from crime_reports
where crime_date is not null
