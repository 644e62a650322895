-- reads: crime_type_label_sets
-- Codes that carried more than one label set.
select iucr, primary_type, description, fbi_code, events, last_seen, label_sets, is_current
from crime_type_label_sets where label_sets > 1
