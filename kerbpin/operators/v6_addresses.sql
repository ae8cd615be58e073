-- The distinct address points under v6 keys.
WITH spellings AS {{keyed_points}}
SELECT DISTINCT street_key AS st_name, h_num_addr AS h_num, boro_name, longitude, latitude
FROM spellings
LEFT JOIN {{street_keys_v6}} USING (spelling)
