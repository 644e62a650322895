-- reads: stg_crimes
-- Case numbers held by two or more staged events.
select case_number, count(*) as events, count(distinct crime_id) as distinct_ids,
       min(crime_date) as first_seen, max(crime_date) as last_seen
from stg_crimes where case_number is not null
group by case_number having count(*) > 1
