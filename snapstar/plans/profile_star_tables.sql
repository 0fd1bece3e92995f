WITH dim_bike_point AS ({upsert_dock_dimension}),
dim_charging_station AS ({upsert_station_dimension}),
dim_connector AS ({upsert_connector_dimension}),
dim_disruption AS ({upsert_disruption_dimension}),
dim_street_segment AS ({upsert_segment_dimension}),
dim_closure_type AS ({insert_closure_kinds}),
fct_bikes_availability_change AS ({load_bike_star}),
fct_connector_availability_change AS ({load_charger_star}),
fct_disrupted_segment AS ({load_road_star})
SELECT 'dim_bike_point' AS table_name, 'id' AS column_name, count(*) AS n_rows, count(*) - count(id) AS n_nulls, count(DISTINCT id) AS n_distinct, NULL::INT AS max_length FROM dim_bike_point
UNION ALL SELECT 'dim_bike_point' AS table_name, 'source_id' AS column_name, count(*) AS n_rows, count(*) - count(source_id) AS n_nulls, count(DISTINCT source_id) AS n_distinct, NULL::INT AS max_length FROM dim_bike_point
UNION ALL SELECT 'dim_bike_point' AS table_name, 'common_name' AS column_name, count(*) AS n_rows, count(*) - count(common_name) AS n_nulls, count(DISTINCT common_name) AS n_distinct, max(length(rtrim(common_name)))::INT AS max_length FROM dim_bike_point
UNION ALL SELECT 'dim_bike_point' AS table_name, 'lat' AS column_name, count(*) AS n_rows, count(*) - count(lat) AS n_nulls, count(DISTINCT lat) AS n_distinct, NULL::INT AS max_length FROM dim_bike_point
UNION ALL SELECT 'dim_bike_point' AS table_name, 'lon' AS column_name, count(*) AS n_rows, count(*) - count(lon) AS n_nulls, count(DISTINCT lon) AS n_distinct, NULL::INT AS max_length FROM dim_bike_point
UNION ALL SELECT 'dim_charging_station' AS table_name, 'id' AS column_name, count(*) AS n_rows, count(*) - count(id) AS n_nulls, count(DISTINCT id) AS n_distinct, NULL::INT AS max_length FROM dim_charging_station
UNION ALL SELECT 'dim_charging_station' AS table_name, 'source_station_id' AS column_name, count(*) AS n_rows, count(*) - count(source_station_id) AS n_nulls, count(DISTINCT source_station_id) AS n_distinct, max(length(rtrim(source_station_id)))::INT AS max_length FROM dim_charging_station
UNION ALL SELECT 'dim_charging_station' AS table_name, 'name' AS column_name, count(*) AS n_rows, count(*) - count(name) AS n_nulls, count(DISTINCT name) AS n_distinct, max(length(rtrim(name)))::INT AS max_length FROM dim_charging_station
UNION ALL SELECT 'dim_charging_station' AS table_name, 'lat' AS column_name, count(*) AS n_rows, count(*) - count(lat) AS n_nulls, count(DISTINCT lat) AS n_distinct, NULL::INT AS max_length FROM dim_charging_station
UNION ALL SELECT 'dim_charging_station' AS table_name, 'lon' AS column_name, count(*) AS n_rows, count(*) - count(lon) AS n_nulls, count(DISTINCT lon) AS n_distinct, NULL::INT AS max_length FROM dim_charging_station
UNION ALL SELECT 'dim_connector' AS table_name, 'id' AS column_name, count(*) AS n_rows, count(*) - count(id) AS n_nulls, count(DISTINCT id) AS n_distinct, NULL::INT AS max_length FROM dim_connector
UNION ALL SELECT 'dim_connector' AS table_name, 'source_id' AS column_name, count(*) AS n_rows, count(*) - count(source_id) AS n_nulls, count(DISTINCT source_id) AS n_distinct, max(length(rtrim(source_id)))::INT AS max_length FROM dim_connector
UNION ALL SELECT 'dim_connector' AS table_name, 'power_kw' AS column_name, count(*) AS n_rows, count(*) - count(power_kw) AS n_nulls, count(DISTINCT power_kw) AS n_distinct, NULL::INT AS max_length FROM dim_connector
UNION ALL SELECT 'dim_connector' AS table_name, 'connector_type' AS column_name, count(*) AS n_rows, count(*) - count(connector_type) AS n_nulls, count(DISTINCT connector_type) AS n_distinct, max(length(rtrim(connector_type)))::INT AS max_length FROM dim_connector
UNION ALL SELECT 'dim_disruption' AS table_name, 'id' AS column_name, count(*) AS n_rows, count(*) - count(id) AS n_nulls, count(DISTINCT id) AS n_distinct, NULL::INT AS max_length FROM dim_disruption
UNION ALL SELECT 'dim_disruption' AS table_name, 'source_id' AS column_name, count(*) AS n_rows, count(*) - count(source_id) AS n_nulls, count(DISTINCT source_id) AS n_distinct, NULL::INT AS max_length FROM dim_disruption
UNION ALL SELECT 'dim_disruption' AS table_name, 'category' AS column_name, count(*) AS n_rows, count(*) - count(category) AS n_nulls, count(DISTINCT category) AS n_distinct, max(length(rtrim(category)))::INT AS max_length FROM dim_disruption
UNION ALL SELECT 'dim_disruption' AS table_name, 'subcategory' AS column_name, count(*) AS n_rows, count(*) - count(subcategory) AS n_nulls, count(DISTINCT subcategory) AS n_distinct, max(length(rtrim(subcategory)))::INT AS max_length FROM dim_disruption
UNION ALL SELECT 'dim_disruption' AS table_name, 'severity' AS column_name, count(*) AS n_rows, count(*) - count(severity) AS n_nulls, count(DISTINCT severity) AS n_distinct, max(length(rtrim(severity)))::INT AS max_length FROM dim_disruption
UNION ALL SELECT 'dim_street_segment' AS table_name, 'id' AS column_name, count(*) AS n_rows, count(*) - count(id) AS n_nulls, count(DISTINCT id) AS n_distinct, NULL::INT AS max_length FROM dim_street_segment
UNION ALL SELECT 'dim_street_segment' AS table_name, 'source_id' AS column_name, count(*) AS n_rows, count(*) - count(source_id) AS n_nulls, count(DISTINCT source_id) AS n_distinct, max(length(rtrim(source_id)))::INT AS max_length FROM dim_street_segment
UNION ALL SELECT 'dim_street_segment' AS table_name, 'start_lat' AS column_name, count(*) AS n_rows, count(*) - count(start_lat) AS n_nulls, count(DISTINCT start_lat) AS n_distinct, NULL::INT AS max_length FROM dim_street_segment
UNION ALL SELECT 'dim_street_segment' AS table_name, 'start_lon' AS column_name, count(*) AS n_rows, count(*) - count(start_lon) AS n_nulls, count(DISTINCT start_lon) AS n_distinct, NULL::INT AS max_length FROM dim_street_segment
UNION ALL SELECT 'dim_street_segment' AS table_name, 'end_lat' AS column_name, count(*) AS n_rows, count(*) - count(end_lat) AS n_nulls, count(DISTINCT end_lat) AS n_distinct, NULL::INT AS max_length FROM dim_street_segment
UNION ALL SELECT 'dim_street_segment' AS table_name, 'end_lon' AS column_name, count(*) AS n_rows, count(*) - count(end_lon) AS n_nulls, count(DISTINCT end_lon) AS n_distinct, NULL::INT AS max_length FROM dim_street_segment
UNION ALL SELECT 'dim_street_segment' AS table_name, 'street_name' AS column_name, count(*) AS n_rows, count(*) - count(street_name) AS n_nulls, count(DISTINCT street_name) AS n_distinct, max(length(rtrim(street_name)))::INT AS max_length FROM dim_street_segment
UNION ALL SELECT 'dim_closure_type' AS table_name, 'id' AS column_name, count(*) AS n_rows, count(*) - count(id) AS n_nulls, count(DISTINCT id) AS n_distinct, NULL::INT AS max_length FROM dim_closure_type
UNION ALL SELECT 'dim_closure_type' AS table_name, 'closure' AS column_name, count(*) AS n_rows, count(*) - count(closure) AS n_nulls, count(DISTINCT closure) AS n_distinct, max(length(rtrim(closure)))::INT AS max_length FROM dim_closure_type
UNION ALL SELECT 'dim_closure_type' AS table_name, 'directions' AS column_name, count(*) AS n_rows, count(*) - count(directions) AS n_nulls, count(DISTINCT directions) AS n_distinct, max(length(rtrim(directions)))::INT AS max_length FROM dim_closure_type
UNION ALL SELECT 'fct_bikes_availability_change' AS table_name, 'bike_point_id' AS column_name, count(*) AS n_rows, count(*) - count(bike_point_id) AS n_nulls, count(DISTINCT bike_point_id) AS n_distinct, NULL::INT AS max_length FROM fct_bikes_availability_change
UNION ALL SELECT 'fct_bikes_availability_change' AS table_name, 'updated_at' AS column_name, count(*) AS n_rows, count(*) - count(updated_at) AS n_nulls, count(DISTINCT updated_at) AS n_distinct, NULL::INT AS max_length FROM fct_bikes_availability_change
UNION ALL SELECT 'fct_bikes_availability_change' AS table_name, 'nb_standard_bikes' AS column_name, count(*) AS n_rows, count(*) - count(nb_standard_bikes) AS n_nulls, count(DISTINCT nb_standard_bikes) AS n_distinct, NULL::INT AS max_length FROM fct_bikes_availability_change
UNION ALL SELECT 'fct_bikes_availability_change' AS table_name, 'nb_e_bikes' AS column_name, count(*) AS n_rows, count(*) - count(nb_e_bikes) AS n_nulls, count(DISTINCT nb_e_bikes) AS n_distinct, NULL::INT AS max_length FROM fct_bikes_availability_change
UNION ALL SELECT 'fct_bikes_availability_change' AS table_name, 'nb_empty_docks' AS column_name, count(*) AS n_rows, count(*) - count(nb_empty_docks) AS n_nulls, count(DISTINCT nb_empty_docks) AS n_distinct, NULL::INT AS max_length FROM fct_bikes_availability_change
UNION ALL SELECT 'fct_bikes_availability_change' AS table_name, 'nb_docks' AS column_name, count(*) AS n_rows, count(*) - count(nb_docks) AS n_nulls, count(DISTINCT nb_docks) AS n_distinct, NULL::INT AS max_length FROM fct_bikes_availability_change
UNION ALL SELECT 'fct_connector_availability_change' AS table_name, 'charging_station_id' AS column_name, count(*) AS n_rows, count(*) - count(charging_station_id) AS n_nulls, count(DISTINCT charging_station_id) AS n_distinct, NULL::INT AS max_length FROM fct_connector_availability_change
UNION ALL SELECT 'fct_connector_availability_change' AS table_name, 'connector_id' AS column_name, count(*) AS n_rows, count(*) - count(connector_id) AS n_nulls, count(DISTINCT connector_id) AS n_distinct, NULL::INT AS max_length FROM fct_connector_availability_change
UNION ALL SELECT 'fct_connector_availability_change' AS table_name, 'updated_at' AS column_name, count(*) AS n_rows, count(*) - count(updated_at) AS n_nulls, count(DISTINCT updated_at) AS n_distinct, NULL::INT AS max_length FROM fct_connector_availability_change
UNION ALL SELECT 'fct_connector_availability_change' AS table_name, 'status' AS column_name, count(*) AS n_rows, count(*) - count(status) AS n_nulls, count(DISTINCT status) AS n_distinct, max(length(rtrim(status)))::INT AS max_length FROM fct_connector_availability_change
UNION ALL SELECT 'fct_disrupted_segment' AS table_name, 'closure_type_id' AS column_name, count(*) AS n_rows, count(*) - count(closure_type_id) AS n_nulls, count(DISTINCT closure_type_id) AS n_distinct, NULL::INT AS max_length FROM fct_disrupted_segment
UNION ALL SELECT 'fct_disrupted_segment' AS table_name, 'disruption_id' AS column_name, count(*) AS n_rows, count(*) - count(disruption_id) AS n_nulls, count(DISTINCT disruption_id) AS n_distinct, NULL::INT AS max_length FROM fct_disrupted_segment
UNION ALL SELECT 'fct_disrupted_segment' AS table_name, 'segment_id' AS column_name, count(*) AS n_rows, count(*) - count(segment_id) AS n_nulls, count(DISTINCT segment_id) AS n_distinct, NULL::INT AS max_length FROM fct_disrupted_segment
UNION ALL SELECT 'fct_disrupted_segment' AS table_name, 'start_date_time' AS column_name, count(*) AS n_rows, count(*) - count(start_date_time) AS n_nulls, count(DISTINCT start_date_time) AS n_distinct, NULL::INT AS max_length FROM fct_disrupted_segment
UNION ALL SELECT 'fct_disrupted_segment' AS table_name, 'end_date_time' AS column_name, count(*) AS n_rows, count(*) - count(end_date_time) AS n_nulls, count(DISTINCT end_date_time) AS n_distinct, NULL::INT AS max_length FROM fct_disrupted_segment
