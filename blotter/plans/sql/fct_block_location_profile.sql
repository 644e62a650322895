-- reads: fct_crimes
-- Count, block total and share rounded half away from zero to 6 places
-- (integer arithmetic keeps the rounding exact).
select block_key, location_type_key, crime_count, block_crime_count,
  cast(((2 * crime_count * 1000000 + block_crime_count) // (2 * block_crime_count)) * 0.000001 as decimal(7, 6))
    as share_of_block
from (
  select block_key, location_type_key, crime_count,
    cast(sum(crime_count) over (partition by block_key) as bigint) as block_crime_count
  from (select block_key, location_type_key, count(*) as crime_count from fct_crimes group by 1, 2) p
) s
