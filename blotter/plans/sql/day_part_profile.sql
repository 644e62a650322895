-- reads: hour_profile_without_midnight
-- Events per part of the day, the default-midnight hour removed.
select day_part, count(distinct hour_key) as hours,
  cast(sum(crime_count) as bigint) as crime_count,
  cast(sum(arrest_count) as bigint) as arrest_count,
  cast(sum(domestic_count) as bigint) as domestic_count
from hour_profile_without_midnight group by day_part
