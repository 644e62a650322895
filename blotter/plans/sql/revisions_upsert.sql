-- reads: feed_latest_versions
-- The landing table with the feed merged: newer versions replace, unseen ids insert.
select
  case when take_feed then f_id else c_id end as id,
  case when take_feed then f_case_number else c_case_number end as case_number,
  case when take_feed then f_crime_date else c_crime_date end as crime_date,
  case when take_feed then f_block else c_block end as block,
  case when take_feed then f_iucr else c_iucr end as iucr,
  case when take_feed then f_primary_type else c_primary_type end as primary_type,
  case when take_feed then f_description else c_description end as description,
  case when take_feed then f_location_description else c_location_description end as location_description,
  case when take_feed then f_arrest else c_arrest end as arrest,
  case when take_feed then f_domestic else c_domestic end as domestic,
  case when take_feed then f_beat else c_beat end as beat,
  case when take_feed then f_district else c_district end as district,
  case when take_feed then f_ward else c_ward end as ward,
  case when take_feed then f_community_area else c_community_area end as community_area,
  case when take_feed then f_fbi_code else c_fbi_code end as fbi_code,
  case when take_feed then f_x_coordinate else c_x_coordinate end as x_coordinate,
  case when take_feed then f_y_coordinate else c_y_coordinate end as y_coordinate,
  case when take_feed then f_year else c_year end as year,
  case when take_feed then f_updated_on else c_updated_on end as updated_on,
  case when take_feed then f_latitude else c_latitude end as latitude,
  case when take_feed then f_longitude else c_longitude end as longitude
from (
  select c.id as c_id, c.case_number as c_case_number, c.crime_date as c_crime_date, c.block as c_block, c.iucr as c_iucr, c.primary_type as c_primary_type, c.description as c_description, c.location_description as c_location_description, c.arrest as c_arrest, c.domestic as c_domestic, c.beat as c_beat, c.district as c_district, c.ward as c_ward, c.community_area as c_community_area, c.fbi_code as c_fbi_code, c.x_coordinate as c_x_coordinate, c.y_coordinate as c_y_coordinate, c.year as c_year, c.updated_on as c_updated_on, c.latitude as c_latitude, c.longitude as c_longitude,
    f.id as f_id, f.case_number as f_case_number, f.crime_date as f_crime_date, f.block as f_block, f.iucr as f_iucr, f.primary_type as f_primary_type, f.description as f_description, f.location_description as f_location_description, f.arrest as f_arrest, f.domestic as f_domestic, f.beat as f_beat, f.district as f_district, f.ward as f_ward, f.community_area as f_community_area, f.fbi_code as f_fbi_code, f.x_coordinate as f_x_coordinate, f.y_coordinate as f_y_coordinate, f.year as f_year, f.updated_on as f_updated_on, f.latitude as f_latitude, f.longitude as f_longitude,
    f.id is not null and (c.id is null or c.updated_on is null or c.updated_on < f.updated_on) as take_feed
  from crime_reports c full outer join feed_latest_versions f on c.id = f.id
) m
