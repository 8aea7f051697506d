WITH
{{_enriched_rows}},
updates AS (
    SELECT e.job_id, e.time, e.task_index, e.cpu_request, e.memory_request,
        abs(e.cpu_request - f.cpu_request) AS cpu_change, abs(e.memory_request - f.memory_request) AS memory_change,
        row_number() OVER (PARTITION BY e.job_id
                           ORDER BY e.time DESC, e.task_index DESC, e.cpu_request DESC, e.memory_request DESC) AS rn
    FROM task_events e JOIN first_valid_request f USING (job_id)
    WHERE e.event_type = 8 AND e.cpu_request IS NOT NULL AND e.memory_request IS NOT NULL
),
stats AS (
    SELECT job_id, count(*)::bigint AS n_updates, max(cpu_change) AS max_cpu_change,
        max(memory_change) AS max_memory_change
    FROM updates GROUP BY job_id
),
latest AS (SELECT job_id, cpu_request, memory_request FROM updates WHERE rn = 1)
SELECT f.job_id, f.cpu_request, f.memory_request, coalesce(s.n_updates, 0)::bigint AS n_updates,
    coalesce(l.cpu_request, f.cpu_request) AS final_cpu_request,
    coalesce(l.memory_request, f.memory_request) AS final_memory_request,
    coalesce(s.max_cpu_change, 0.0) AS max_cpu_change, coalesce(s.max_memory_change, 0.0) AS max_memory_change
FROM first_valid_request f LEFT JOIN stats s USING (job_id) LEFT JOIN latest l USING (job_id)
