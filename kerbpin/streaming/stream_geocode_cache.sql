WITH tickets AS {{decoded_messages}}
SELECT * FROM {{new_cache_entries}}
