-- reads:
-- The keys of all hours of a day.
select unnest(range(24)) as hour_key
