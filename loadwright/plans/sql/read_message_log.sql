SELECT * FROM etl_message_log
