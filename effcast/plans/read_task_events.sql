SELECT time, missing_info, job_id, task_index, machine_id, event_type, user, scheduling_class, priority, cpu_request, memory_request, disk_space_request, different_machines_restriction FROM task_events
WHERE time IS NOT NULL AND job_id IS NOT NULL AND task_index IS NOT NULL AND event_type IS NOT NULL
  AND scheduling_class IS NOT NULL AND priority IS NOT NULL AND event_type BETWEEN 0 AND 8
