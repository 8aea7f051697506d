WITH busiest AS (
    SELECT job_id FROM task_usage GROUP BY job_id ORDER BY count(*) DESC, job_id LIMIT 3)
SELECT * FROM task_usage WHERE job_id IN (SELECT job_id FROM busiest)
