WITH
{{_enriched_rows}}
SELECT job_id, end_time, count(*)::BIGINT AS n_rows, avg(efficiency) AS mean_efficiency
FROM enriched_all GROUP BY job_id, end_time
