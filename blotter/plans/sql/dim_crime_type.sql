-- reads: crime_type_label_sets
-- One row per code with its current label set.
select md5(iucr) as crime_type_key, iucr, primary_type, description, fbi_code
from crime_type_label_sets where is_current
