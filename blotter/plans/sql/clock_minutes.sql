-- reads:
-- The keys of all minutes of a day.
select h * 100 + m as time_key from (select unnest(range(24)) as h) hours, (select unnest(range(60)) as m) minutes
