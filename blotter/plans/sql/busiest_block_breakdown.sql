-- reads: fct_block_location_profile, dim_block, dim_location_type
-- The busiest block's five leading location types by share.
with busiest as (
  select block_key from fct_block_location_profile where block_key is not null
  order by block_crime_count desc, block_key limit 1
), ranked as (
  select cast(row_number() over (order by p.share_of_block desc, p.location_type_key) as integer) as type_rank, p.*
  from fct_block_location_profile p join busiest using (block_key)
)
select r.type_rank, r.block_key, b.block, r.block_crime_count, r.location_type_key, l.location_type,
       r.crime_count, r.share_of_block
from ranked r left join dim_block b on b.block_key = r.block_key
left join dim_location_type l on l.location_type_key = r.location_type_key
where r.type_rank <= 5
