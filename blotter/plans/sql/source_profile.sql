-- reads: stg_crimes
-- One-row profile of source gaps and placeholders.
select
  (select count(*) from crime_reports) as landing_rows,
  (select count(*) from crime_reports where crime_date is null) as undated_rows,
  count(*) filter (where iucr is null) as null_iucr,
  count(*) filter (where block is null) as null_block,
  count(*) filter (where location_description is null) as null_location,
  count(*) filter (where location_description = 'OTHER') as other_location,
  count(*) filter (where community_area is null) as null_area,
  count(*) filter (where community_area = 0) as area_zero,
  count(*) filter (where ward is null) as null_ward,
  count(*) filter (where x_coordinate is null or y_coordinate is null) as no_xy,
  count(*) filter (where latitude is null or longitude is null) as no_latlon,
  count(*) filter (where x_coordinate is null and y_coordinate is null and latitude is null and longitude is null) as no_coordinates,
  count(distinct (x_coordinate, y_coordinate)) filter (where x_coordinate is not null and y_coordinate is not null) as distinct_xy,
  count(distinct (latitude, longitude)) filter (where latitude is not null and longitude is not null) as distinct_latlon
from stg_crimes
