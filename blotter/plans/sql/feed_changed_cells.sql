-- reads: revisions_upsert
-- Monthly type cells whose counts differ before and after the merge (full recomputation).
with before_fact as (
  select cast(year(crime_date) * 100 + month(crime_date) as integer) as month_key,
         md5(nullif(trim(iucr, ' '), '')) as crime_type_key, md5(nullif(trim(block, ' '), '')) as block_key,
         arrest, domestic
  from crime_reports where crime_date is not null
), after_fact as (
  select cast(year(crime_date) * 100 + month(crime_date) as integer) as month_key,
         md5(nullif(trim(iucr, ' '), '')) as crime_type_key, md5(nullif(trim(block, ' '), '')) as block_key,
         arrest, domestic
  from revisions_upsert where crime_date is not null
), b as (
  select month_key, crime_type_key, count(*) as c, count(*) filter (where arrest) as a,
         count(*) filter (where domestic) as d, count(distinct block_key) as bl
  from before_fact group by 1, 2
), a as (
  select month_key, crime_type_key, count(*) as c, count(*) filter (where arrest) as a,
         count(*) filter (where domestic) as d, count(distinct block_key) as bl
  from after_fact group by 1, 2
)
select coalesce(b.month_key, a.month_key) as month_key,
  case when b.month_key is not null then b.crime_type_key else a.crime_type_key end as crime_type_key,
  coalesce(b.c, 0) as crime_count_before, coalesce(a.c, 0) as crime_count_after,
  coalesce(b.a, 0) as arrest_count_before, coalesce(a.a, 0) as arrest_count_after,
  coalesce(b.d, 0) as domestic_count_before, coalesce(a.d, 0) as domestic_count_after,
  coalesce(b.bl, 0) as distinct_blocks_before, coalesce(a.bl, 0) as distinct_blocks_after
from b full outer join a on b.month_key = a.month_key and b.crime_type_key is not distinct from a.crime_type_key
where coalesce(b.c, 0) <> coalesce(a.c, 0) or coalesce(b.a, 0) <> coalesce(a.a, 0)
   or coalesce(b.d, 0) <> coalesce(a.d, 0) or coalesce(b.bl, 0) <> coalesce(a.bl, 0)
