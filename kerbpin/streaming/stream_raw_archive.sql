SELECT raw_text AS value FROM {{decoded_messages}}
