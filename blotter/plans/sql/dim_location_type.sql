-- reads: stg_crimes
-- Place labels plus the unknown member.
select md5(location_description) as location_type_key, location_description as location_type, false as is_unknown
from (select distinct location_description from stg_crimes where location_description is not null) t
union all
select md5('__UNKNOWN__'), cast(null as varchar), true
