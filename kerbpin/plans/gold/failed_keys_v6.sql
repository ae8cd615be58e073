SELECT DISTINCT st_name, h_num, boro_name FROM {{match_v6}} WHERE boro_name <> 'UNKNOWN' AND longitude IS NULL
