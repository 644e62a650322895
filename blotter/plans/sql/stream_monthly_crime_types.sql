-- reads: fct_monthly_crime_types
-- over: crime_reports = revisions_upsert
-- The monthly type snapshot over the landing table with the feed merged in.
select * from fct_monthly_crime_types
