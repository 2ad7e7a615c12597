SELECT destination_table_name, CAST(execution_stop_date AS DATE) AS load_date, COUNT(*) AS runs,
       CAST(COALESCE(SUM(extract_row_count), 0) AS BIGINT) AS rows_extracted
FROM etl_task WHERE successful_processing_ind AND execution_stop_date IS NOT NULL
GROUP BY 1, 2
