-- reads: stg_crimes
-- Community areas plus the unknown member -1.
select cast(community_area as integer) as community_area_key, cast(community_area as integer) as community_area,
       community_area = 0 as is_unknown
from (select distinct community_area from stg_crimes where community_area is not null) a
union all
select -1, cast(null as integer), true
