-- reads: fct_hourly_crime_profile
-- Events per hour, the default-midnight hour removed. Each part of the day has six hours.
select hour_key, printf('%02d:00', hour_key) as hour_label,
  ['LATE NIGHT', 'MORNING', 'AFTERNOON', 'EVENING'][hour_key // 6 + 1] as day_part,
  cast(sum(crime_count) as bigint) as crime_count,
  cast(sum(arrest_count) as bigint) as arrest_count,
  cast(sum(domestic_count) as bigint) as domestic_count
from fct_hourly_crime_profile
where hour_key > 0
group by hour_key
