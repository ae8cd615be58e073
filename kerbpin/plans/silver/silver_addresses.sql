WITH spellings AS {{keyed_points}}
SELECT DISTINCT street_key AS st_name, h_num_addr, boro_name, longitude, latitude
FROM spellings
LEFT JOIN {{street_keys_v7}} USING (spelling)
