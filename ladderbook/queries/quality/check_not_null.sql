WITH required AS $required_values
SELECT table_name, column_name, record_id FROM required WHERE is_null
