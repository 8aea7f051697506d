WITH
{{_interval_series}}
SELECT job_id, end_time, efficiency, lead(efficiency) OVER (PARTITION BY job_id ORDER BY end_time) AS efficiency_next FROM series
