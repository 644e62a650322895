-- reads: stg_crimes
-- Observed blocks.
select md5(block) as block_key, block
from (select distinct block from stg_crimes where block is not null) b
