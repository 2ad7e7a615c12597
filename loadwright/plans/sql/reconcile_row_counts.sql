SELECT task_key, destination_table_name, target_initial_row_count, extract_row_count, target_final_row_count,
       target_final_row_count - (target_initial_row_count + extract_row_count) AS difference
FROM etl_task
WHERE successful_processing_ind AND source_type IS DISTINCT FROM 'Master'
  AND target_initial_row_count IS NOT NULL AND extract_row_count IS NOT NULL AND target_final_row_count IS NOT NULL
  AND target_final_row_count <> target_initial_row_count + extract_row_count
