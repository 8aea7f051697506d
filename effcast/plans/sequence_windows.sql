WITH
{{_sequence_series}},
idx AS (
    SELECT *, (row_number() OVER (PARTITION BY job_id ORDER BY end_time) - 1) AS step,
        count(*) OVER (PARTITION BY job_id) AS n FROM seq
),
split AS (
    SELECT *, CASE WHEN step >= n - floor(n::DOUBLE * 0.2) THEN 'test'
        WHEN step >= n - floor(n::DOUBLE * 0.4) THEN 'validation' ELSE 'train' END AS split FROM idx
),
pos AS (
    SELECT *, (row_number() OVER (PARTITION BY job_id, split ORDER BY end_time) - 1)::INT AS window_start,
        count(*) OVER (PARTITION BY job_id, split) AS m,
        [cpu_rate, canonical_memory_usage, assigned_memory_usage, unmapped_page_cache, total_page_cache, maximum_memory_usage, disk_io_time, local_disk_space_usage, maximum_cpu_rate, maximum_disk_io_time, cycles_per_instruction, memory_accesses_per_instruction, cpu_ratio_usage, memory_ratio_usage, disk_ratio_usage] AS x FROM split
),
framed AS (
    SELECT job_id, split, window_start, m,
        list(x) OVER (PARTITION BY job_id, split ORDER BY window_start ROWS BETWEEN CURRENT ROW AND 63 FOLLOWING) AS encoder,
        list(efficiency) OVER (PARTITION BY job_id, split ORDER BY window_start ROWS BETWEEN CURRENT ROW AND 63 FOLLOWING) AS decoder,
        list(efficiency) OVER (PARTITION BY job_id, split ORDER BY window_start ROWS BETWEEN 64 FOLLOWING AND 64 FOLLOWING) AS target
    FROM pos
)
SELECT job_id, split, window_start, encoder, decoder, target FROM framed WHERE window_start <= m - 65
