-- reads: dim_crime_type
-- Distinct current primary labels.
select md5(primary_type) as crime_category_key, primary_type
from (select distinct primary_type from dim_crime_type where primary_type is not null) t
