-- reads: fct_block_location_profile
-- Mean modal location-type share over all blocks and over blocks with 100 or more events.
with per_block as (
  select block_key, max(share_of_block) as modal, max(block_crime_count) as total
  from fct_block_location_profile group by block_key
)
select 1 as min_events, count(*) as blocks, avg(cast(modal as double)) as mean_modal_share from per_block where total >= 1
union all
select 100, count(*), avg(cast(modal as double)) from per_block where total >= 100
