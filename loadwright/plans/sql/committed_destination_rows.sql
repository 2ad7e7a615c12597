SELECT * FROM time_entries e WHERE e.etl_task_key IN (SELECT task_key FROM etl_task WHERE successful_processing_ind)
