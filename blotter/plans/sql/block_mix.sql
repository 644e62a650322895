-- reads: fct_crimes, dim_crime_type, dim_block
-- Violent-category share per block.
select f.block_key, b.block, count(*) as crime_count,
  count(*) filter (where t.primary_type in ('HOMICIDE', 'SEXUAL ASSAULT', 'ROBBERY', 'BATTERY', 'ASSAULT')) as set_count,
  (count(*) filter (where t.primary_type in ('HOMICIDE', 'SEXUAL ASSAULT', 'ROBBERY', 'BATTERY', 'ASSAULT')))
    / count(*) as set_share
from fct_crimes f
left join dim_crime_type t on t.crime_type_key = f.crime_type_key
left join dim_block b on b.block_key = f.block_key
where f.block_key is not null
group by 1, 2
