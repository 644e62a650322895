-- reads: stg_crimes
-- Events whose recorded year disagrees with the year of their date.
select cast(year(crime_date) as integer) as event_year, cast(year as integer) as recorded_year,
  count(*) as events, min(crime_id) as first_id, max(crime_id) as last_id
from stg_crimes
where year is not null and year <> year(crime_date)
group by 1, 2
