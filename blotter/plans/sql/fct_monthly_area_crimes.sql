-- reads: fct_crimes, dim_location, dim_crime_type
-- Month x area x current category snapshot; no area becomes -1.
select cast(f.date_key // 100 as integer) as month_key,
  coalesce(cast(l.community_area as integer), -1) as community_area_key,
  md5(t.primary_type) as crime_category_key,
  count(*) as crime_count,
  count(*) filter (where f.arrest) as arrest_count,
  count(*) filter (where f.domestic) as domestic_count
from fct_crimes f
join dim_location l on l.location_key = f.location_key
join dim_crime_type t on t.crime_type_key = f.crime_type_key
group by 1, 2, 3
