-- reads: stg_crimes
-- Observed geography combinations, nulls as values.
select
  md5(coalesce(beat, '') || '|' || coalesce(district, '') || '|' || coalesce(cast(ward as varchar), '')
      || '|' || coalesce(cast(community_area as varchar), '')) as location_key,
  beat, district, ward, community_area
from (select distinct beat, district, ward, community_area from stg_crimes) l
