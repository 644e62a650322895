-- reads:
-- One row per (id, updated_on): the content of its latest delivery, first arrival, delivery count.
select id, updated_on, case_number, crime_date, block, iucr, primary_type, description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, latitude, longitude, first_received_at, deliveries
from (
  select *,
    row_number() over (partition by id, updated_on order by received_at desc, case_number desc nulls last, crime_date desc nulls last, block desc nulls last, iucr desc nulls last, primary_type desc nulls last, description desc nulls last, location_description desc nulls last, arrest desc nulls last, domestic desc nulls last, beat desc nulls last, district desc nulls last, ward desc nulls last, community_area desc nulls last, fbi_code desc nulls last, x_coordinate desc nulls last, y_coordinate desc nulls last, year desc nulls last, latitude desc nulls last, longitude desc nulls last) as rn,
    min(received_at) over (partition by id, updated_on) as first_received_at,
    count(*) over (partition by id, updated_on) as deliveries
  from report_feed
) v
where rn = 1
