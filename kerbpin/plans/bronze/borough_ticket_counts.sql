SELECT borough AS borough_name, count(*) AS ticket_rows FROM {{tickets_with_display_borough}} GROUP BY ALL
