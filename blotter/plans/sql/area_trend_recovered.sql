-- reads: stg_crimes, dim_crime_type
-- Monthly counts per area and category; events without an area take the one that most events of their block have.
with homes as (
  select block, arg_min(community_area, (-n, community_area)) as home from (
    select block, community_area, count(*) as n from stg_crimes
    where block is not null and community_area <> 0 group by all
  ) counted group by block
),
placed as (
  select s.*, h.home, coalesce(s.community_area, 0) = 0 and h.home is not null as recovered
  from stg_crimes s left join homes h on h.block = s.block
)
select cast(date_key // 100 as integer) as month_key,
  cast(case when recovered then home else coalesce(community_area, -1) end as integer) as community_area_key,
  md5(t.primary_type) as crime_category_key,
  count(*) as crime_count,
  count(*) filter (where arrest) as arrest_count,
  count(*) filter (where domestic) as domestic_count,
  count(*) filter (where recovered) as recovered_count
from placed p join dim_crime_type t on t.iucr = p.iucr
group by 1, 2, 3
