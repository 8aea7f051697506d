WITH
{{_interval_series}}
SELECT job_id, end_time, step, (step // 72)::int AS fold, ((step // 72) * 72)::int AS history_rows FROM indexed
