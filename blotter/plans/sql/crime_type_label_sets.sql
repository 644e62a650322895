-- reads: stg_crimes
-- Label sets per code, the most recently used one flagged current.
select iucr, primary_type, description, fbi_code, events, last_seen,
  count(*) over (partition by iucr) as label_sets,
  row_number() over (partition by iucr order by last_seen desc nulls last, events desc,
                     primary_type asc nulls last, description asc nulls last,
                     fbi_code asc nulls last) = 1 as is_current
from (
  select iucr, primary_type, description, fbi_code, count(*) as events, max(crime_date) as last_seen
  from stg_crimes where iucr is not null
  group by iucr, primary_type, description, fbi_code
) g
