SELECT * FROM task_events WHERE cpu_request IS NOT NULL AND memory_request IS NOT NULL
