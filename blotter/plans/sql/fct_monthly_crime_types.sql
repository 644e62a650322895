-- reads: fct_crimes
-- Sparse month x type snapshot with exact distinct blocks.
select cast(date_key // 100 as integer) as month_key, crime_type_key,
  count(*) as crime_count,
  count(*) filter (where arrest) as arrest_count,
  count(*) filter (where domestic) as domestic_count,
  count(distinct block_key) as distinct_blocks
from fct_crimes
group by 1, 2
