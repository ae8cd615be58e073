SELECT * EXCLUDE (msg_partition, msg_offset, msg_time, msg_value, raw_text, body) FROM {{latest_messages}}
