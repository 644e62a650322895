-- reads: fct_block_location_profile
-- Blocks whose rounded shares miss 1 by more than one ten-thousandth.
select block_key, cast(sum(share_of_block) as decimal(17, 6)) as total_share
from fct_block_location_profile group by block_key
having abs(sum(share_of_block) - 1) > 0.0001
