SELECT * FROM etl_task
