WITH
{{_interval_series}},
base AS (SELECT *, lead(efficiency) OVER (PARTITION BY job_id ORDER BY end_time) AS efficiency_next FROM series)
SELECT job_id, 'cpu_rate' AS column_a, 'cpu_rate' AS column_b, regr_count(cpu_rate, cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_rate, cpu_rate) >= 2 AND regr_sxx(cpu_rate, cpu_rate) <> 0 AND regr_syy(cpu_rate, cpu_rate) <> 0 THEN regr_sxy(cpu_rate, cpu_rate) / sqrt(regr_sxx(cpu_rate, cpu_rate) * regr_syy(cpu_rate, cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_rate' AS column_a, 'canonical_memory_usage' AS column_b, regr_count(canonical_memory_usage, cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(canonical_memory_usage, cpu_rate) >= 2 AND regr_sxx(canonical_memory_usage, cpu_rate) <> 0 AND regr_syy(canonical_memory_usage, cpu_rate) <> 0 THEN regr_sxy(canonical_memory_usage, cpu_rate) / sqrt(regr_sxx(canonical_memory_usage, cpu_rate) * regr_syy(canonical_memory_usage, cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_rate' AS column_a, 'assigned_memory_usage' AS column_b, regr_count(assigned_memory_usage, cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(assigned_memory_usage, cpu_rate) >= 2 AND regr_sxx(assigned_memory_usage, cpu_rate) <> 0 AND regr_syy(assigned_memory_usage, cpu_rate) <> 0 THEN regr_sxy(assigned_memory_usage, cpu_rate) / sqrt(regr_sxx(assigned_memory_usage, cpu_rate) * regr_syy(assigned_memory_usage, cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_rate' AS column_a, 'unmapped_page_cache' AS column_b, regr_count(unmapped_page_cache, cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(unmapped_page_cache, cpu_rate) >= 2 AND regr_sxx(unmapped_page_cache, cpu_rate) <> 0 AND regr_syy(unmapped_page_cache, cpu_rate) <> 0 THEN regr_sxy(unmapped_page_cache, cpu_rate) / sqrt(regr_sxx(unmapped_page_cache, cpu_rate) * regr_syy(unmapped_page_cache, cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_rate' AS column_a, 'total_page_cache' AS column_b, regr_count(total_page_cache, cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(total_page_cache, cpu_rate) >= 2 AND regr_sxx(total_page_cache, cpu_rate) <> 0 AND regr_syy(total_page_cache, cpu_rate) <> 0 THEN regr_sxy(total_page_cache, cpu_rate) / sqrt(regr_sxx(total_page_cache, cpu_rate) * regr_syy(total_page_cache, cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_rate' AS column_a, 'maximum_memory_usage' AS column_b, regr_count(maximum_memory_usage, cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_memory_usage, cpu_rate) >= 2 AND regr_sxx(maximum_memory_usage, cpu_rate) <> 0 AND regr_syy(maximum_memory_usage, cpu_rate) <> 0 THEN regr_sxy(maximum_memory_usage, cpu_rate) / sqrt(regr_sxx(maximum_memory_usage, cpu_rate) * regr_syy(maximum_memory_usage, cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_rate' AS column_a, 'disk_io_time' AS column_b, regr_count(disk_io_time, cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_io_time, cpu_rate) >= 2 AND regr_sxx(disk_io_time, cpu_rate) <> 0 AND regr_syy(disk_io_time, cpu_rate) <> 0 THEN regr_sxy(disk_io_time, cpu_rate) / sqrt(regr_sxx(disk_io_time, cpu_rate) * regr_syy(disk_io_time, cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_rate' AS column_a, 'local_disk_space_usage' AS column_b, regr_count(local_disk_space_usage, cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(local_disk_space_usage, cpu_rate) >= 2 AND regr_sxx(local_disk_space_usage, cpu_rate) <> 0 AND regr_syy(local_disk_space_usage, cpu_rate) <> 0 THEN regr_sxy(local_disk_space_usage, cpu_rate) / sqrt(regr_sxx(local_disk_space_usage, cpu_rate) * regr_syy(local_disk_space_usage, cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_rate' AS column_a, 'maximum_cpu_rate' AS column_b, regr_count(maximum_cpu_rate, cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_cpu_rate, cpu_rate) >= 2 AND regr_sxx(maximum_cpu_rate, cpu_rate) <> 0 AND regr_syy(maximum_cpu_rate, cpu_rate) <> 0 THEN regr_sxy(maximum_cpu_rate, cpu_rate) / sqrt(regr_sxx(maximum_cpu_rate, cpu_rate) * regr_syy(maximum_cpu_rate, cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_rate' AS column_a, 'maximum_disk_io_time' AS column_b, regr_count(maximum_disk_io_time, cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_disk_io_time, cpu_rate) >= 2 AND regr_sxx(maximum_disk_io_time, cpu_rate) <> 0 AND regr_syy(maximum_disk_io_time, cpu_rate) <> 0 THEN regr_sxy(maximum_disk_io_time, cpu_rate) / sqrt(regr_sxx(maximum_disk_io_time, cpu_rate) * regr_syy(maximum_disk_io_time, cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_rate' AS column_a, 'cycles_per_instruction' AS column_b, regr_count(cycles_per_instruction, cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(cycles_per_instruction, cpu_rate) >= 2 AND regr_sxx(cycles_per_instruction, cpu_rate) <> 0 AND regr_syy(cycles_per_instruction, cpu_rate) <> 0 THEN regr_sxy(cycles_per_instruction, cpu_rate) / sqrt(regr_sxx(cycles_per_instruction, cpu_rate) * regr_syy(cycles_per_instruction, cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_rate' AS column_a, 'memory_accesses_per_instruction' AS column_b, regr_count(memory_accesses_per_instruction, cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_accesses_per_instruction, cpu_rate) >= 2 AND regr_sxx(memory_accesses_per_instruction, cpu_rate) <> 0 AND regr_syy(memory_accesses_per_instruction, cpu_rate) <> 0 THEN regr_sxy(memory_accesses_per_instruction, cpu_rate) / sqrt(regr_sxx(memory_accesses_per_instruction, cpu_rate) * regr_syy(memory_accesses_per_instruction, cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_rate' AS column_a, 'cpu_ratio_usage' AS column_b, regr_count(cpu_ratio_usage, cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_ratio_usage, cpu_rate) >= 2 AND regr_sxx(cpu_ratio_usage, cpu_rate) <> 0 AND regr_syy(cpu_ratio_usage, cpu_rate) <> 0 THEN regr_sxy(cpu_ratio_usage, cpu_rate) / sqrt(regr_sxx(cpu_ratio_usage, cpu_rate) * regr_syy(cpu_ratio_usage, cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_rate' AS column_a, 'memory_ratio_usage' AS column_b, regr_count(memory_ratio_usage, cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_ratio_usage, cpu_rate) >= 2 AND regr_sxx(memory_ratio_usage, cpu_rate) <> 0 AND regr_syy(memory_ratio_usage, cpu_rate) <> 0 THEN regr_sxy(memory_ratio_usage, cpu_rate) / sqrt(regr_sxx(memory_ratio_usage, cpu_rate) * regr_syy(memory_ratio_usage, cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_rate' AS column_a, 'disk_ratio_usage' AS column_b, regr_count(disk_ratio_usage, cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_ratio_usage, cpu_rate) >= 2 AND regr_sxx(disk_ratio_usage, cpu_rate) <> 0 AND regr_syy(disk_ratio_usage, cpu_rate) <> 0 THEN regr_sxy(disk_ratio_usage, cpu_rate) / sqrt(regr_sxx(disk_ratio_usage, cpu_rate) * regr_syy(disk_ratio_usage, cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_rate' AS column_a, 'efficiency' AS column_b, regr_count(efficiency, cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency, cpu_rate) >= 2 AND regr_sxx(efficiency, cpu_rate) <> 0 AND regr_syy(efficiency, cpu_rate) <> 0 THEN regr_sxy(efficiency, cpu_rate) / sqrt(regr_sxx(efficiency, cpu_rate) * regr_syy(efficiency, cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_rate' AS column_a, 'efficiency_next' AS column_b, regr_count(efficiency_next, cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency_next, cpu_rate) >= 2 AND regr_sxx(efficiency_next, cpu_rate) <> 0 AND regr_syy(efficiency_next, cpu_rate) <> 0 THEN regr_sxy(efficiency_next, cpu_rate) / sqrt(regr_sxx(efficiency_next, cpu_rate) * regr_syy(efficiency_next, cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'canonical_memory_usage' AS column_a, 'cpu_rate' AS column_b, regr_count(cpu_rate, canonical_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_rate, canonical_memory_usage) >= 2 AND regr_sxx(cpu_rate, canonical_memory_usage) <> 0 AND regr_syy(cpu_rate, canonical_memory_usage) <> 0 THEN regr_sxy(cpu_rate, canonical_memory_usage) / sqrt(regr_sxx(cpu_rate, canonical_memory_usage) * regr_syy(cpu_rate, canonical_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'canonical_memory_usage' AS column_a, 'canonical_memory_usage' AS column_b, regr_count(canonical_memory_usage, canonical_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(canonical_memory_usage, canonical_memory_usage) >= 2 AND regr_sxx(canonical_memory_usage, canonical_memory_usage) <> 0 AND regr_syy(canonical_memory_usage, canonical_memory_usage) <> 0 THEN regr_sxy(canonical_memory_usage, canonical_memory_usage) / sqrt(regr_sxx(canonical_memory_usage, canonical_memory_usage) * regr_syy(canonical_memory_usage, canonical_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'canonical_memory_usage' AS column_a, 'assigned_memory_usage' AS column_b, regr_count(assigned_memory_usage, canonical_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(assigned_memory_usage, canonical_memory_usage) >= 2 AND regr_sxx(assigned_memory_usage, canonical_memory_usage) <> 0 AND regr_syy(assigned_memory_usage, canonical_memory_usage) <> 0 THEN regr_sxy(assigned_memory_usage, canonical_memory_usage) / sqrt(regr_sxx(assigned_memory_usage, canonical_memory_usage) * regr_syy(assigned_memory_usage, canonical_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'canonical_memory_usage' AS column_a, 'unmapped_page_cache' AS column_b, regr_count(unmapped_page_cache, canonical_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(unmapped_page_cache, canonical_memory_usage) >= 2 AND regr_sxx(unmapped_page_cache, canonical_memory_usage) <> 0 AND regr_syy(unmapped_page_cache, canonical_memory_usage) <> 0 THEN regr_sxy(unmapped_page_cache, canonical_memory_usage) / sqrt(regr_sxx(unmapped_page_cache, canonical_memory_usage) * regr_syy(unmapped_page_cache, canonical_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'canonical_memory_usage' AS column_a, 'total_page_cache' AS column_b, regr_count(total_page_cache, canonical_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(total_page_cache, canonical_memory_usage) >= 2 AND regr_sxx(total_page_cache, canonical_memory_usage) <> 0 AND regr_syy(total_page_cache, canonical_memory_usage) <> 0 THEN regr_sxy(total_page_cache, canonical_memory_usage) / sqrt(regr_sxx(total_page_cache, canonical_memory_usage) * regr_syy(total_page_cache, canonical_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'canonical_memory_usage' AS column_a, 'maximum_memory_usage' AS column_b, regr_count(maximum_memory_usage, canonical_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_memory_usage, canonical_memory_usage) >= 2 AND regr_sxx(maximum_memory_usage, canonical_memory_usage) <> 0 AND regr_syy(maximum_memory_usage, canonical_memory_usage) <> 0 THEN regr_sxy(maximum_memory_usage, canonical_memory_usage) / sqrt(regr_sxx(maximum_memory_usage, canonical_memory_usage) * regr_syy(maximum_memory_usage, canonical_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'canonical_memory_usage' AS column_a, 'disk_io_time' AS column_b, regr_count(disk_io_time, canonical_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_io_time, canonical_memory_usage) >= 2 AND regr_sxx(disk_io_time, canonical_memory_usage) <> 0 AND regr_syy(disk_io_time, canonical_memory_usage) <> 0 THEN regr_sxy(disk_io_time, canonical_memory_usage) / sqrt(regr_sxx(disk_io_time, canonical_memory_usage) * regr_syy(disk_io_time, canonical_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'canonical_memory_usage' AS column_a, 'local_disk_space_usage' AS column_b, regr_count(local_disk_space_usage, canonical_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(local_disk_space_usage, canonical_memory_usage) >= 2 AND regr_sxx(local_disk_space_usage, canonical_memory_usage) <> 0 AND regr_syy(local_disk_space_usage, canonical_memory_usage) <> 0 THEN regr_sxy(local_disk_space_usage, canonical_memory_usage) / sqrt(regr_sxx(local_disk_space_usage, canonical_memory_usage) * regr_syy(local_disk_space_usage, canonical_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'canonical_memory_usage' AS column_a, 'maximum_cpu_rate' AS column_b, regr_count(maximum_cpu_rate, canonical_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_cpu_rate, canonical_memory_usage) >= 2 AND regr_sxx(maximum_cpu_rate, canonical_memory_usage) <> 0 AND regr_syy(maximum_cpu_rate, canonical_memory_usage) <> 0 THEN regr_sxy(maximum_cpu_rate, canonical_memory_usage) / sqrt(regr_sxx(maximum_cpu_rate, canonical_memory_usage) * regr_syy(maximum_cpu_rate, canonical_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'canonical_memory_usage' AS column_a, 'maximum_disk_io_time' AS column_b, regr_count(maximum_disk_io_time, canonical_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_disk_io_time, canonical_memory_usage) >= 2 AND regr_sxx(maximum_disk_io_time, canonical_memory_usage) <> 0 AND regr_syy(maximum_disk_io_time, canonical_memory_usage) <> 0 THEN regr_sxy(maximum_disk_io_time, canonical_memory_usage) / sqrt(regr_sxx(maximum_disk_io_time, canonical_memory_usage) * regr_syy(maximum_disk_io_time, canonical_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'canonical_memory_usage' AS column_a, 'cycles_per_instruction' AS column_b, regr_count(cycles_per_instruction, canonical_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(cycles_per_instruction, canonical_memory_usage) >= 2 AND regr_sxx(cycles_per_instruction, canonical_memory_usage) <> 0 AND regr_syy(cycles_per_instruction, canonical_memory_usage) <> 0 THEN regr_sxy(cycles_per_instruction, canonical_memory_usage) / sqrt(regr_sxx(cycles_per_instruction, canonical_memory_usage) * regr_syy(cycles_per_instruction, canonical_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'canonical_memory_usage' AS column_a, 'memory_accesses_per_instruction' AS column_b, regr_count(memory_accesses_per_instruction, canonical_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_accesses_per_instruction, canonical_memory_usage) >= 2 AND regr_sxx(memory_accesses_per_instruction, canonical_memory_usage) <> 0 AND regr_syy(memory_accesses_per_instruction, canonical_memory_usage) <> 0 THEN regr_sxy(memory_accesses_per_instruction, canonical_memory_usage) / sqrt(regr_sxx(memory_accesses_per_instruction, canonical_memory_usage) * regr_syy(memory_accesses_per_instruction, canonical_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'canonical_memory_usage' AS column_a, 'cpu_ratio_usage' AS column_b, regr_count(cpu_ratio_usage, canonical_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_ratio_usage, canonical_memory_usage) >= 2 AND regr_sxx(cpu_ratio_usage, canonical_memory_usage) <> 0 AND regr_syy(cpu_ratio_usage, canonical_memory_usage) <> 0 THEN regr_sxy(cpu_ratio_usage, canonical_memory_usage) / sqrt(regr_sxx(cpu_ratio_usage, canonical_memory_usage) * regr_syy(cpu_ratio_usage, canonical_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'canonical_memory_usage' AS column_a, 'memory_ratio_usage' AS column_b, regr_count(memory_ratio_usage, canonical_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_ratio_usage, canonical_memory_usage) >= 2 AND regr_sxx(memory_ratio_usage, canonical_memory_usage) <> 0 AND regr_syy(memory_ratio_usage, canonical_memory_usage) <> 0 THEN regr_sxy(memory_ratio_usage, canonical_memory_usage) / sqrt(regr_sxx(memory_ratio_usage, canonical_memory_usage) * regr_syy(memory_ratio_usage, canonical_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'canonical_memory_usage' AS column_a, 'disk_ratio_usage' AS column_b, regr_count(disk_ratio_usage, canonical_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_ratio_usage, canonical_memory_usage) >= 2 AND regr_sxx(disk_ratio_usage, canonical_memory_usage) <> 0 AND regr_syy(disk_ratio_usage, canonical_memory_usage) <> 0 THEN regr_sxy(disk_ratio_usage, canonical_memory_usage) / sqrt(regr_sxx(disk_ratio_usage, canonical_memory_usage) * regr_syy(disk_ratio_usage, canonical_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'canonical_memory_usage' AS column_a, 'efficiency' AS column_b, regr_count(efficiency, canonical_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency, canonical_memory_usage) >= 2 AND regr_sxx(efficiency, canonical_memory_usage) <> 0 AND regr_syy(efficiency, canonical_memory_usage) <> 0 THEN regr_sxy(efficiency, canonical_memory_usage) / sqrt(regr_sxx(efficiency, canonical_memory_usage) * regr_syy(efficiency, canonical_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'canonical_memory_usage' AS column_a, 'efficiency_next' AS column_b, regr_count(efficiency_next, canonical_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency_next, canonical_memory_usage) >= 2 AND regr_sxx(efficiency_next, canonical_memory_usage) <> 0 AND regr_syy(efficiency_next, canonical_memory_usage) <> 0 THEN regr_sxy(efficiency_next, canonical_memory_usage) / sqrt(regr_sxx(efficiency_next, canonical_memory_usage) * regr_syy(efficiency_next, canonical_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'assigned_memory_usage' AS column_a, 'cpu_rate' AS column_b, regr_count(cpu_rate, assigned_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_rate, assigned_memory_usage) >= 2 AND regr_sxx(cpu_rate, assigned_memory_usage) <> 0 AND regr_syy(cpu_rate, assigned_memory_usage) <> 0 THEN regr_sxy(cpu_rate, assigned_memory_usage) / sqrt(regr_sxx(cpu_rate, assigned_memory_usage) * regr_syy(cpu_rate, assigned_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'assigned_memory_usage' AS column_a, 'canonical_memory_usage' AS column_b, regr_count(canonical_memory_usage, assigned_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(canonical_memory_usage, assigned_memory_usage) >= 2 AND regr_sxx(canonical_memory_usage, assigned_memory_usage) <> 0 AND regr_syy(canonical_memory_usage, assigned_memory_usage) <> 0 THEN regr_sxy(canonical_memory_usage, assigned_memory_usage) / sqrt(regr_sxx(canonical_memory_usage, assigned_memory_usage) * regr_syy(canonical_memory_usage, assigned_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'assigned_memory_usage' AS column_a, 'assigned_memory_usage' AS column_b, regr_count(assigned_memory_usage, assigned_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(assigned_memory_usage, assigned_memory_usage) >= 2 AND regr_sxx(assigned_memory_usage, assigned_memory_usage) <> 0 AND regr_syy(assigned_memory_usage, assigned_memory_usage) <> 0 THEN regr_sxy(assigned_memory_usage, assigned_memory_usage) / sqrt(regr_sxx(assigned_memory_usage, assigned_memory_usage) * regr_syy(assigned_memory_usage, assigned_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'assigned_memory_usage' AS column_a, 'unmapped_page_cache' AS column_b, regr_count(unmapped_page_cache, assigned_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(unmapped_page_cache, assigned_memory_usage) >= 2 AND regr_sxx(unmapped_page_cache, assigned_memory_usage) <> 0 AND regr_syy(unmapped_page_cache, assigned_memory_usage) <> 0 THEN regr_sxy(unmapped_page_cache, assigned_memory_usage) / sqrt(regr_sxx(unmapped_page_cache, assigned_memory_usage) * regr_syy(unmapped_page_cache, assigned_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'assigned_memory_usage' AS column_a, 'total_page_cache' AS column_b, regr_count(total_page_cache, assigned_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(total_page_cache, assigned_memory_usage) >= 2 AND regr_sxx(total_page_cache, assigned_memory_usage) <> 0 AND regr_syy(total_page_cache, assigned_memory_usage) <> 0 THEN regr_sxy(total_page_cache, assigned_memory_usage) / sqrt(regr_sxx(total_page_cache, assigned_memory_usage) * regr_syy(total_page_cache, assigned_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'assigned_memory_usage' AS column_a, 'maximum_memory_usage' AS column_b, regr_count(maximum_memory_usage, assigned_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_memory_usage, assigned_memory_usage) >= 2 AND regr_sxx(maximum_memory_usage, assigned_memory_usage) <> 0 AND regr_syy(maximum_memory_usage, assigned_memory_usage) <> 0 THEN regr_sxy(maximum_memory_usage, assigned_memory_usage) / sqrt(regr_sxx(maximum_memory_usage, assigned_memory_usage) * regr_syy(maximum_memory_usage, assigned_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'assigned_memory_usage' AS column_a, 'disk_io_time' AS column_b, regr_count(disk_io_time, assigned_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_io_time, assigned_memory_usage) >= 2 AND regr_sxx(disk_io_time, assigned_memory_usage) <> 0 AND regr_syy(disk_io_time, assigned_memory_usage) <> 0 THEN regr_sxy(disk_io_time, assigned_memory_usage) / sqrt(regr_sxx(disk_io_time, assigned_memory_usage) * regr_syy(disk_io_time, assigned_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'assigned_memory_usage' AS column_a, 'local_disk_space_usage' AS column_b, regr_count(local_disk_space_usage, assigned_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(local_disk_space_usage, assigned_memory_usage) >= 2 AND regr_sxx(local_disk_space_usage, assigned_memory_usage) <> 0 AND regr_syy(local_disk_space_usage, assigned_memory_usage) <> 0 THEN regr_sxy(local_disk_space_usage, assigned_memory_usage) / sqrt(regr_sxx(local_disk_space_usage, assigned_memory_usage) * regr_syy(local_disk_space_usage, assigned_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'assigned_memory_usage' AS column_a, 'maximum_cpu_rate' AS column_b, regr_count(maximum_cpu_rate, assigned_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_cpu_rate, assigned_memory_usage) >= 2 AND regr_sxx(maximum_cpu_rate, assigned_memory_usage) <> 0 AND regr_syy(maximum_cpu_rate, assigned_memory_usage) <> 0 THEN regr_sxy(maximum_cpu_rate, assigned_memory_usage) / sqrt(regr_sxx(maximum_cpu_rate, assigned_memory_usage) * regr_syy(maximum_cpu_rate, assigned_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'assigned_memory_usage' AS column_a, 'maximum_disk_io_time' AS column_b, regr_count(maximum_disk_io_time, assigned_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_disk_io_time, assigned_memory_usage) >= 2 AND regr_sxx(maximum_disk_io_time, assigned_memory_usage) <> 0 AND regr_syy(maximum_disk_io_time, assigned_memory_usage) <> 0 THEN regr_sxy(maximum_disk_io_time, assigned_memory_usage) / sqrt(regr_sxx(maximum_disk_io_time, assigned_memory_usage) * regr_syy(maximum_disk_io_time, assigned_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'assigned_memory_usage' AS column_a, 'cycles_per_instruction' AS column_b, regr_count(cycles_per_instruction, assigned_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(cycles_per_instruction, assigned_memory_usage) >= 2 AND regr_sxx(cycles_per_instruction, assigned_memory_usage) <> 0 AND regr_syy(cycles_per_instruction, assigned_memory_usage) <> 0 THEN regr_sxy(cycles_per_instruction, assigned_memory_usage) / sqrt(regr_sxx(cycles_per_instruction, assigned_memory_usage) * regr_syy(cycles_per_instruction, assigned_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'assigned_memory_usage' AS column_a, 'memory_accesses_per_instruction' AS column_b, regr_count(memory_accesses_per_instruction, assigned_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_accesses_per_instruction, assigned_memory_usage) >= 2 AND regr_sxx(memory_accesses_per_instruction, assigned_memory_usage) <> 0 AND regr_syy(memory_accesses_per_instruction, assigned_memory_usage) <> 0 THEN regr_sxy(memory_accesses_per_instruction, assigned_memory_usage) / sqrt(regr_sxx(memory_accesses_per_instruction, assigned_memory_usage) * regr_syy(memory_accesses_per_instruction, assigned_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'assigned_memory_usage' AS column_a, 'cpu_ratio_usage' AS column_b, regr_count(cpu_ratio_usage, assigned_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_ratio_usage, assigned_memory_usage) >= 2 AND regr_sxx(cpu_ratio_usage, assigned_memory_usage) <> 0 AND regr_syy(cpu_ratio_usage, assigned_memory_usage) <> 0 THEN regr_sxy(cpu_ratio_usage, assigned_memory_usage) / sqrt(regr_sxx(cpu_ratio_usage, assigned_memory_usage) * regr_syy(cpu_ratio_usage, assigned_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'assigned_memory_usage' AS column_a, 'memory_ratio_usage' AS column_b, regr_count(memory_ratio_usage, assigned_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_ratio_usage, assigned_memory_usage) >= 2 AND regr_sxx(memory_ratio_usage, assigned_memory_usage) <> 0 AND regr_syy(memory_ratio_usage, assigned_memory_usage) <> 0 THEN regr_sxy(memory_ratio_usage, assigned_memory_usage) / sqrt(regr_sxx(memory_ratio_usage, assigned_memory_usage) * regr_syy(memory_ratio_usage, assigned_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'assigned_memory_usage' AS column_a, 'disk_ratio_usage' AS column_b, regr_count(disk_ratio_usage, assigned_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_ratio_usage, assigned_memory_usage) >= 2 AND regr_sxx(disk_ratio_usage, assigned_memory_usage) <> 0 AND regr_syy(disk_ratio_usage, assigned_memory_usage) <> 0 THEN regr_sxy(disk_ratio_usage, assigned_memory_usage) / sqrt(regr_sxx(disk_ratio_usage, assigned_memory_usage) * regr_syy(disk_ratio_usage, assigned_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'assigned_memory_usage' AS column_a, 'efficiency' AS column_b, regr_count(efficiency, assigned_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency, assigned_memory_usage) >= 2 AND regr_sxx(efficiency, assigned_memory_usage) <> 0 AND regr_syy(efficiency, assigned_memory_usage) <> 0 THEN regr_sxy(efficiency, assigned_memory_usage) / sqrt(regr_sxx(efficiency, assigned_memory_usage) * regr_syy(efficiency, assigned_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'assigned_memory_usage' AS column_a, 'efficiency_next' AS column_b, regr_count(efficiency_next, assigned_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency_next, assigned_memory_usage) >= 2 AND regr_sxx(efficiency_next, assigned_memory_usage) <> 0 AND regr_syy(efficiency_next, assigned_memory_usage) <> 0 THEN regr_sxy(efficiency_next, assigned_memory_usage) / sqrt(regr_sxx(efficiency_next, assigned_memory_usage) * regr_syy(efficiency_next, assigned_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'unmapped_page_cache' AS column_a, 'cpu_rate' AS column_b, regr_count(cpu_rate, unmapped_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_rate, unmapped_page_cache) >= 2 AND regr_sxx(cpu_rate, unmapped_page_cache) <> 0 AND regr_syy(cpu_rate, unmapped_page_cache) <> 0 THEN regr_sxy(cpu_rate, unmapped_page_cache) / sqrt(regr_sxx(cpu_rate, unmapped_page_cache) * regr_syy(cpu_rate, unmapped_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'unmapped_page_cache' AS column_a, 'canonical_memory_usage' AS column_b, regr_count(canonical_memory_usage, unmapped_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(canonical_memory_usage, unmapped_page_cache) >= 2 AND regr_sxx(canonical_memory_usage, unmapped_page_cache) <> 0 AND regr_syy(canonical_memory_usage, unmapped_page_cache) <> 0 THEN regr_sxy(canonical_memory_usage, unmapped_page_cache) / sqrt(regr_sxx(canonical_memory_usage, unmapped_page_cache) * regr_syy(canonical_memory_usage, unmapped_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'unmapped_page_cache' AS column_a, 'assigned_memory_usage' AS column_b, regr_count(assigned_memory_usage, unmapped_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(assigned_memory_usage, unmapped_page_cache) >= 2 AND regr_sxx(assigned_memory_usage, unmapped_page_cache) <> 0 AND regr_syy(assigned_memory_usage, unmapped_page_cache) <> 0 THEN regr_sxy(assigned_memory_usage, unmapped_page_cache) / sqrt(regr_sxx(assigned_memory_usage, unmapped_page_cache) * regr_syy(assigned_memory_usage, unmapped_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'unmapped_page_cache' AS column_a, 'unmapped_page_cache' AS column_b, regr_count(unmapped_page_cache, unmapped_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(unmapped_page_cache, unmapped_page_cache) >= 2 AND regr_sxx(unmapped_page_cache, unmapped_page_cache) <> 0 AND regr_syy(unmapped_page_cache, unmapped_page_cache) <> 0 THEN regr_sxy(unmapped_page_cache, unmapped_page_cache) / sqrt(regr_sxx(unmapped_page_cache, unmapped_page_cache) * regr_syy(unmapped_page_cache, unmapped_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'unmapped_page_cache' AS column_a, 'total_page_cache' AS column_b, regr_count(total_page_cache, unmapped_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(total_page_cache, unmapped_page_cache) >= 2 AND regr_sxx(total_page_cache, unmapped_page_cache) <> 0 AND regr_syy(total_page_cache, unmapped_page_cache) <> 0 THEN regr_sxy(total_page_cache, unmapped_page_cache) / sqrt(regr_sxx(total_page_cache, unmapped_page_cache) * regr_syy(total_page_cache, unmapped_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'unmapped_page_cache' AS column_a, 'maximum_memory_usage' AS column_b, regr_count(maximum_memory_usage, unmapped_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_memory_usage, unmapped_page_cache) >= 2 AND regr_sxx(maximum_memory_usage, unmapped_page_cache) <> 0 AND regr_syy(maximum_memory_usage, unmapped_page_cache) <> 0 THEN regr_sxy(maximum_memory_usage, unmapped_page_cache) / sqrt(regr_sxx(maximum_memory_usage, unmapped_page_cache) * regr_syy(maximum_memory_usage, unmapped_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'unmapped_page_cache' AS column_a, 'disk_io_time' AS column_b, regr_count(disk_io_time, unmapped_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_io_time, unmapped_page_cache) >= 2 AND regr_sxx(disk_io_time, unmapped_page_cache) <> 0 AND regr_syy(disk_io_time, unmapped_page_cache) <> 0 THEN regr_sxy(disk_io_time, unmapped_page_cache) / sqrt(regr_sxx(disk_io_time, unmapped_page_cache) * regr_syy(disk_io_time, unmapped_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'unmapped_page_cache' AS column_a, 'local_disk_space_usage' AS column_b, regr_count(local_disk_space_usage, unmapped_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(local_disk_space_usage, unmapped_page_cache) >= 2 AND regr_sxx(local_disk_space_usage, unmapped_page_cache) <> 0 AND regr_syy(local_disk_space_usage, unmapped_page_cache) <> 0 THEN regr_sxy(local_disk_space_usage, unmapped_page_cache) / sqrt(regr_sxx(local_disk_space_usage, unmapped_page_cache) * regr_syy(local_disk_space_usage, unmapped_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'unmapped_page_cache' AS column_a, 'maximum_cpu_rate' AS column_b, regr_count(maximum_cpu_rate, unmapped_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_cpu_rate, unmapped_page_cache) >= 2 AND regr_sxx(maximum_cpu_rate, unmapped_page_cache) <> 0 AND regr_syy(maximum_cpu_rate, unmapped_page_cache) <> 0 THEN regr_sxy(maximum_cpu_rate, unmapped_page_cache) / sqrt(regr_sxx(maximum_cpu_rate, unmapped_page_cache) * regr_syy(maximum_cpu_rate, unmapped_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'unmapped_page_cache' AS column_a, 'maximum_disk_io_time' AS column_b, regr_count(maximum_disk_io_time, unmapped_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_disk_io_time, unmapped_page_cache) >= 2 AND regr_sxx(maximum_disk_io_time, unmapped_page_cache) <> 0 AND regr_syy(maximum_disk_io_time, unmapped_page_cache) <> 0 THEN regr_sxy(maximum_disk_io_time, unmapped_page_cache) / sqrt(regr_sxx(maximum_disk_io_time, unmapped_page_cache) * regr_syy(maximum_disk_io_time, unmapped_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'unmapped_page_cache' AS column_a, 'cycles_per_instruction' AS column_b, regr_count(cycles_per_instruction, unmapped_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(cycles_per_instruction, unmapped_page_cache) >= 2 AND regr_sxx(cycles_per_instruction, unmapped_page_cache) <> 0 AND regr_syy(cycles_per_instruction, unmapped_page_cache) <> 0 THEN regr_sxy(cycles_per_instruction, unmapped_page_cache) / sqrt(regr_sxx(cycles_per_instruction, unmapped_page_cache) * regr_syy(cycles_per_instruction, unmapped_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'unmapped_page_cache' AS column_a, 'memory_accesses_per_instruction' AS column_b, regr_count(memory_accesses_per_instruction, unmapped_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_accesses_per_instruction, unmapped_page_cache) >= 2 AND regr_sxx(memory_accesses_per_instruction, unmapped_page_cache) <> 0 AND regr_syy(memory_accesses_per_instruction, unmapped_page_cache) <> 0 THEN regr_sxy(memory_accesses_per_instruction, unmapped_page_cache) / sqrt(regr_sxx(memory_accesses_per_instruction, unmapped_page_cache) * regr_syy(memory_accesses_per_instruction, unmapped_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'unmapped_page_cache' AS column_a, 'cpu_ratio_usage' AS column_b, regr_count(cpu_ratio_usage, unmapped_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_ratio_usage, unmapped_page_cache) >= 2 AND regr_sxx(cpu_ratio_usage, unmapped_page_cache) <> 0 AND regr_syy(cpu_ratio_usage, unmapped_page_cache) <> 0 THEN regr_sxy(cpu_ratio_usage, unmapped_page_cache) / sqrt(regr_sxx(cpu_ratio_usage, unmapped_page_cache) * regr_syy(cpu_ratio_usage, unmapped_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'unmapped_page_cache' AS column_a, 'memory_ratio_usage' AS column_b, regr_count(memory_ratio_usage, unmapped_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_ratio_usage, unmapped_page_cache) >= 2 AND regr_sxx(memory_ratio_usage, unmapped_page_cache) <> 0 AND regr_syy(memory_ratio_usage, unmapped_page_cache) <> 0 THEN regr_sxy(memory_ratio_usage, unmapped_page_cache) / sqrt(regr_sxx(memory_ratio_usage, unmapped_page_cache) * regr_syy(memory_ratio_usage, unmapped_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'unmapped_page_cache' AS column_a, 'disk_ratio_usage' AS column_b, regr_count(disk_ratio_usage, unmapped_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_ratio_usage, unmapped_page_cache) >= 2 AND regr_sxx(disk_ratio_usage, unmapped_page_cache) <> 0 AND regr_syy(disk_ratio_usage, unmapped_page_cache) <> 0 THEN regr_sxy(disk_ratio_usage, unmapped_page_cache) / sqrt(regr_sxx(disk_ratio_usage, unmapped_page_cache) * regr_syy(disk_ratio_usage, unmapped_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'unmapped_page_cache' AS column_a, 'efficiency' AS column_b, regr_count(efficiency, unmapped_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency, unmapped_page_cache) >= 2 AND regr_sxx(efficiency, unmapped_page_cache) <> 0 AND regr_syy(efficiency, unmapped_page_cache) <> 0 THEN regr_sxy(efficiency, unmapped_page_cache) / sqrt(regr_sxx(efficiency, unmapped_page_cache) * regr_syy(efficiency, unmapped_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'unmapped_page_cache' AS column_a, 'efficiency_next' AS column_b, regr_count(efficiency_next, unmapped_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency_next, unmapped_page_cache) >= 2 AND regr_sxx(efficiency_next, unmapped_page_cache) <> 0 AND regr_syy(efficiency_next, unmapped_page_cache) <> 0 THEN regr_sxy(efficiency_next, unmapped_page_cache) / sqrt(regr_sxx(efficiency_next, unmapped_page_cache) * regr_syy(efficiency_next, unmapped_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'total_page_cache' AS column_a, 'cpu_rate' AS column_b, regr_count(cpu_rate, total_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_rate, total_page_cache) >= 2 AND regr_sxx(cpu_rate, total_page_cache) <> 0 AND regr_syy(cpu_rate, total_page_cache) <> 0 THEN regr_sxy(cpu_rate, total_page_cache) / sqrt(regr_sxx(cpu_rate, total_page_cache) * regr_syy(cpu_rate, total_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'total_page_cache' AS column_a, 'canonical_memory_usage' AS column_b, regr_count(canonical_memory_usage, total_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(canonical_memory_usage, total_page_cache) >= 2 AND regr_sxx(canonical_memory_usage, total_page_cache) <> 0 AND regr_syy(canonical_memory_usage, total_page_cache) <> 0 THEN regr_sxy(canonical_memory_usage, total_page_cache) / sqrt(regr_sxx(canonical_memory_usage, total_page_cache) * regr_syy(canonical_memory_usage, total_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'total_page_cache' AS column_a, 'assigned_memory_usage' AS column_b, regr_count(assigned_memory_usage, total_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(assigned_memory_usage, total_page_cache) >= 2 AND regr_sxx(assigned_memory_usage, total_page_cache) <> 0 AND regr_syy(assigned_memory_usage, total_page_cache) <> 0 THEN regr_sxy(assigned_memory_usage, total_page_cache) / sqrt(regr_sxx(assigned_memory_usage, total_page_cache) * regr_syy(assigned_memory_usage, total_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'total_page_cache' AS column_a, 'unmapped_page_cache' AS column_b, regr_count(unmapped_page_cache, total_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(unmapped_page_cache, total_page_cache) >= 2 AND regr_sxx(unmapped_page_cache, total_page_cache) <> 0 AND regr_syy(unmapped_page_cache, total_page_cache) <> 0 THEN regr_sxy(unmapped_page_cache, total_page_cache) / sqrt(regr_sxx(unmapped_page_cache, total_page_cache) * regr_syy(unmapped_page_cache, total_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'total_page_cache' AS column_a, 'total_page_cache' AS column_b, regr_count(total_page_cache, total_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(total_page_cache, total_page_cache) >= 2 AND regr_sxx(total_page_cache, total_page_cache) <> 0 AND regr_syy(total_page_cache, total_page_cache) <> 0 THEN regr_sxy(total_page_cache, total_page_cache) / sqrt(regr_sxx(total_page_cache, total_page_cache) * regr_syy(total_page_cache, total_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'total_page_cache' AS column_a, 'maximum_memory_usage' AS column_b, regr_count(maximum_memory_usage, total_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_memory_usage, total_page_cache) >= 2 AND regr_sxx(maximum_memory_usage, total_page_cache) <> 0 AND regr_syy(maximum_memory_usage, total_page_cache) <> 0 THEN regr_sxy(maximum_memory_usage, total_page_cache) / sqrt(regr_sxx(maximum_memory_usage, total_page_cache) * regr_syy(maximum_memory_usage, total_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'total_page_cache' AS column_a, 'disk_io_time' AS column_b, regr_count(disk_io_time, total_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_io_time, total_page_cache) >= 2 AND regr_sxx(disk_io_time, total_page_cache) <> 0 AND regr_syy(disk_io_time, total_page_cache) <> 0 THEN regr_sxy(disk_io_time, total_page_cache) / sqrt(regr_sxx(disk_io_time, total_page_cache) * regr_syy(disk_io_time, total_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'total_page_cache' AS column_a, 'local_disk_space_usage' AS column_b, regr_count(local_disk_space_usage, total_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(local_disk_space_usage, total_page_cache) >= 2 AND regr_sxx(local_disk_space_usage, total_page_cache) <> 0 AND regr_syy(local_disk_space_usage, total_page_cache) <> 0 THEN regr_sxy(local_disk_space_usage, total_page_cache) / sqrt(regr_sxx(local_disk_space_usage, total_page_cache) * regr_syy(local_disk_space_usage, total_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'total_page_cache' AS column_a, 'maximum_cpu_rate' AS column_b, regr_count(maximum_cpu_rate, total_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_cpu_rate, total_page_cache) >= 2 AND regr_sxx(maximum_cpu_rate, total_page_cache) <> 0 AND regr_syy(maximum_cpu_rate, total_page_cache) <> 0 THEN regr_sxy(maximum_cpu_rate, total_page_cache) / sqrt(regr_sxx(maximum_cpu_rate, total_page_cache) * regr_syy(maximum_cpu_rate, total_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'total_page_cache' AS column_a, 'maximum_disk_io_time' AS column_b, regr_count(maximum_disk_io_time, total_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_disk_io_time, total_page_cache) >= 2 AND regr_sxx(maximum_disk_io_time, total_page_cache) <> 0 AND regr_syy(maximum_disk_io_time, total_page_cache) <> 0 THEN regr_sxy(maximum_disk_io_time, total_page_cache) / sqrt(regr_sxx(maximum_disk_io_time, total_page_cache) * regr_syy(maximum_disk_io_time, total_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'total_page_cache' AS column_a, 'cycles_per_instruction' AS column_b, regr_count(cycles_per_instruction, total_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(cycles_per_instruction, total_page_cache) >= 2 AND regr_sxx(cycles_per_instruction, total_page_cache) <> 0 AND regr_syy(cycles_per_instruction, total_page_cache) <> 0 THEN regr_sxy(cycles_per_instruction, total_page_cache) / sqrt(regr_sxx(cycles_per_instruction, total_page_cache) * regr_syy(cycles_per_instruction, total_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'total_page_cache' AS column_a, 'memory_accesses_per_instruction' AS column_b, regr_count(memory_accesses_per_instruction, total_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_accesses_per_instruction, total_page_cache) >= 2 AND regr_sxx(memory_accesses_per_instruction, total_page_cache) <> 0 AND regr_syy(memory_accesses_per_instruction, total_page_cache) <> 0 THEN regr_sxy(memory_accesses_per_instruction, total_page_cache) / sqrt(regr_sxx(memory_accesses_per_instruction, total_page_cache) * regr_syy(memory_accesses_per_instruction, total_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'total_page_cache' AS column_a, 'cpu_ratio_usage' AS column_b, regr_count(cpu_ratio_usage, total_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_ratio_usage, total_page_cache) >= 2 AND regr_sxx(cpu_ratio_usage, total_page_cache) <> 0 AND regr_syy(cpu_ratio_usage, total_page_cache) <> 0 THEN regr_sxy(cpu_ratio_usage, total_page_cache) / sqrt(regr_sxx(cpu_ratio_usage, total_page_cache) * regr_syy(cpu_ratio_usage, total_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'total_page_cache' AS column_a, 'memory_ratio_usage' AS column_b, regr_count(memory_ratio_usage, total_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_ratio_usage, total_page_cache) >= 2 AND regr_sxx(memory_ratio_usage, total_page_cache) <> 0 AND regr_syy(memory_ratio_usage, total_page_cache) <> 0 THEN regr_sxy(memory_ratio_usage, total_page_cache) / sqrt(regr_sxx(memory_ratio_usage, total_page_cache) * regr_syy(memory_ratio_usage, total_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'total_page_cache' AS column_a, 'disk_ratio_usage' AS column_b, regr_count(disk_ratio_usage, total_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_ratio_usage, total_page_cache) >= 2 AND regr_sxx(disk_ratio_usage, total_page_cache) <> 0 AND regr_syy(disk_ratio_usage, total_page_cache) <> 0 THEN regr_sxy(disk_ratio_usage, total_page_cache) / sqrt(regr_sxx(disk_ratio_usage, total_page_cache) * regr_syy(disk_ratio_usage, total_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'total_page_cache' AS column_a, 'efficiency' AS column_b, regr_count(efficiency, total_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency, total_page_cache) >= 2 AND regr_sxx(efficiency, total_page_cache) <> 0 AND regr_syy(efficiency, total_page_cache) <> 0 THEN regr_sxy(efficiency, total_page_cache) / sqrt(regr_sxx(efficiency, total_page_cache) * regr_syy(efficiency, total_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'total_page_cache' AS column_a, 'efficiency_next' AS column_b, regr_count(efficiency_next, total_page_cache)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency_next, total_page_cache) >= 2 AND regr_sxx(efficiency_next, total_page_cache) <> 0 AND regr_syy(efficiency_next, total_page_cache) <> 0 THEN regr_sxy(efficiency_next, total_page_cache) / sqrt(regr_sxx(efficiency_next, total_page_cache) * regr_syy(efficiency_next, total_page_cache)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_memory_usage' AS column_a, 'cpu_rate' AS column_b, regr_count(cpu_rate, maximum_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_rate, maximum_memory_usage) >= 2 AND regr_sxx(cpu_rate, maximum_memory_usage) <> 0 AND regr_syy(cpu_rate, maximum_memory_usage) <> 0 THEN regr_sxy(cpu_rate, maximum_memory_usage) / sqrt(regr_sxx(cpu_rate, maximum_memory_usage) * regr_syy(cpu_rate, maximum_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_memory_usage' AS column_a, 'canonical_memory_usage' AS column_b, regr_count(canonical_memory_usage, maximum_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(canonical_memory_usage, maximum_memory_usage) >= 2 AND regr_sxx(canonical_memory_usage, maximum_memory_usage) <> 0 AND regr_syy(canonical_memory_usage, maximum_memory_usage) <> 0 THEN regr_sxy(canonical_memory_usage, maximum_memory_usage) / sqrt(regr_sxx(canonical_memory_usage, maximum_memory_usage) * regr_syy(canonical_memory_usage, maximum_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_memory_usage' AS column_a, 'assigned_memory_usage' AS column_b, regr_count(assigned_memory_usage, maximum_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(assigned_memory_usage, maximum_memory_usage) >= 2 AND regr_sxx(assigned_memory_usage, maximum_memory_usage) <> 0 AND regr_syy(assigned_memory_usage, maximum_memory_usage) <> 0 THEN regr_sxy(assigned_memory_usage, maximum_memory_usage) / sqrt(regr_sxx(assigned_memory_usage, maximum_memory_usage) * regr_syy(assigned_memory_usage, maximum_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_memory_usage' AS column_a, 'unmapped_page_cache' AS column_b, regr_count(unmapped_page_cache, maximum_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(unmapped_page_cache, maximum_memory_usage) >= 2 AND regr_sxx(unmapped_page_cache, maximum_memory_usage) <> 0 AND regr_syy(unmapped_page_cache, maximum_memory_usage) <> 0 THEN regr_sxy(unmapped_page_cache, maximum_memory_usage) / sqrt(regr_sxx(unmapped_page_cache, maximum_memory_usage) * regr_syy(unmapped_page_cache, maximum_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_memory_usage' AS column_a, 'total_page_cache' AS column_b, regr_count(total_page_cache, maximum_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(total_page_cache, maximum_memory_usage) >= 2 AND regr_sxx(total_page_cache, maximum_memory_usage) <> 0 AND regr_syy(total_page_cache, maximum_memory_usage) <> 0 THEN regr_sxy(total_page_cache, maximum_memory_usage) / sqrt(regr_sxx(total_page_cache, maximum_memory_usage) * regr_syy(total_page_cache, maximum_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_memory_usage' AS column_a, 'maximum_memory_usage' AS column_b, regr_count(maximum_memory_usage, maximum_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_memory_usage, maximum_memory_usage) >= 2 AND regr_sxx(maximum_memory_usage, maximum_memory_usage) <> 0 AND regr_syy(maximum_memory_usage, maximum_memory_usage) <> 0 THEN regr_sxy(maximum_memory_usage, maximum_memory_usage) / sqrt(regr_sxx(maximum_memory_usage, maximum_memory_usage) * regr_syy(maximum_memory_usage, maximum_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_memory_usage' AS column_a, 'disk_io_time' AS column_b, regr_count(disk_io_time, maximum_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_io_time, maximum_memory_usage) >= 2 AND regr_sxx(disk_io_time, maximum_memory_usage) <> 0 AND regr_syy(disk_io_time, maximum_memory_usage) <> 0 THEN regr_sxy(disk_io_time, maximum_memory_usage) / sqrt(regr_sxx(disk_io_time, maximum_memory_usage) * regr_syy(disk_io_time, maximum_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_memory_usage' AS column_a, 'local_disk_space_usage' AS column_b, regr_count(local_disk_space_usage, maximum_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(local_disk_space_usage, maximum_memory_usage) >= 2 AND regr_sxx(local_disk_space_usage, maximum_memory_usage) <> 0 AND regr_syy(local_disk_space_usage, maximum_memory_usage) <> 0 THEN regr_sxy(local_disk_space_usage, maximum_memory_usage) / sqrt(regr_sxx(local_disk_space_usage, maximum_memory_usage) * regr_syy(local_disk_space_usage, maximum_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_memory_usage' AS column_a, 'maximum_cpu_rate' AS column_b, regr_count(maximum_cpu_rate, maximum_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_cpu_rate, maximum_memory_usage) >= 2 AND regr_sxx(maximum_cpu_rate, maximum_memory_usage) <> 0 AND regr_syy(maximum_cpu_rate, maximum_memory_usage) <> 0 THEN regr_sxy(maximum_cpu_rate, maximum_memory_usage) / sqrt(regr_sxx(maximum_cpu_rate, maximum_memory_usage) * regr_syy(maximum_cpu_rate, maximum_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_memory_usage' AS column_a, 'maximum_disk_io_time' AS column_b, regr_count(maximum_disk_io_time, maximum_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_disk_io_time, maximum_memory_usage) >= 2 AND regr_sxx(maximum_disk_io_time, maximum_memory_usage) <> 0 AND regr_syy(maximum_disk_io_time, maximum_memory_usage) <> 0 THEN regr_sxy(maximum_disk_io_time, maximum_memory_usage) / sqrt(regr_sxx(maximum_disk_io_time, maximum_memory_usage) * regr_syy(maximum_disk_io_time, maximum_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_memory_usage' AS column_a, 'cycles_per_instruction' AS column_b, regr_count(cycles_per_instruction, maximum_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(cycles_per_instruction, maximum_memory_usage) >= 2 AND regr_sxx(cycles_per_instruction, maximum_memory_usage) <> 0 AND regr_syy(cycles_per_instruction, maximum_memory_usage) <> 0 THEN regr_sxy(cycles_per_instruction, maximum_memory_usage) / sqrt(regr_sxx(cycles_per_instruction, maximum_memory_usage) * regr_syy(cycles_per_instruction, maximum_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_memory_usage' AS column_a, 'memory_accesses_per_instruction' AS column_b, regr_count(memory_accesses_per_instruction, maximum_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_accesses_per_instruction, maximum_memory_usage) >= 2 AND regr_sxx(memory_accesses_per_instruction, maximum_memory_usage) <> 0 AND regr_syy(memory_accesses_per_instruction, maximum_memory_usage) <> 0 THEN regr_sxy(memory_accesses_per_instruction, maximum_memory_usage) / sqrt(regr_sxx(memory_accesses_per_instruction, maximum_memory_usage) * regr_syy(memory_accesses_per_instruction, maximum_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_memory_usage' AS column_a, 'cpu_ratio_usage' AS column_b, regr_count(cpu_ratio_usage, maximum_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_ratio_usage, maximum_memory_usage) >= 2 AND regr_sxx(cpu_ratio_usage, maximum_memory_usage) <> 0 AND regr_syy(cpu_ratio_usage, maximum_memory_usage) <> 0 THEN regr_sxy(cpu_ratio_usage, maximum_memory_usage) / sqrt(regr_sxx(cpu_ratio_usage, maximum_memory_usage) * regr_syy(cpu_ratio_usage, maximum_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_memory_usage' AS column_a, 'memory_ratio_usage' AS column_b, regr_count(memory_ratio_usage, maximum_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_ratio_usage, maximum_memory_usage) >= 2 AND regr_sxx(memory_ratio_usage, maximum_memory_usage) <> 0 AND regr_syy(memory_ratio_usage, maximum_memory_usage) <> 0 THEN regr_sxy(memory_ratio_usage, maximum_memory_usage) / sqrt(regr_sxx(memory_ratio_usage, maximum_memory_usage) * regr_syy(memory_ratio_usage, maximum_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_memory_usage' AS column_a, 'disk_ratio_usage' AS column_b, regr_count(disk_ratio_usage, maximum_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_ratio_usage, maximum_memory_usage) >= 2 AND regr_sxx(disk_ratio_usage, maximum_memory_usage) <> 0 AND regr_syy(disk_ratio_usage, maximum_memory_usage) <> 0 THEN regr_sxy(disk_ratio_usage, maximum_memory_usage) / sqrt(regr_sxx(disk_ratio_usage, maximum_memory_usage) * regr_syy(disk_ratio_usage, maximum_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_memory_usage' AS column_a, 'efficiency' AS column_b, regr_count(efficiency, maximum_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency, maximum_memory_usage) >= 2 AND regr_sxx(efficiency, maximum_memory_usage) <> 0 AND regr_syy(efficiency, maximum_memory_usage) <> 0 THEN regr_sxy(efficiency, maximum_memory_usage) / sqrt(regr_sxx(efficiency, maximum_memory_usage) * regr_syy(efficiency, maximum_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_memory_usage' AS column_a, 'efficiency_next' AS column_b, regr_count(efficiency_next, maximum_memory_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency_next, maximum_memory_usage) >= 2 AND regr_sxx(efficiency_next, maximum_memory_usage) <> 0 AND regr_syy(efficiency_next, maximum_memory_usage) <> 0 THEN regr_sxy(efficiency_next, maximum_memory_usage) / sqrt(regr_sxx(efficiency_next, maximum_memory_usage) * regr_syy(efficiency_next, maximum_memory_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_io_time' AS column_a, 'cpu_rate' AS column_b, regr_count(cpu_rate, disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_rate, disk_io_time) >= 2 AND regr_sxx(cpu_rate, disk_io_time) <> 0 AND regr_syy(cpu_rate, disk_io_time) <> 0 THEN regr_sxy(cpu_rate, disk_io_time) / sqrt(regr_sxx(cpu_rate, disk_io_time) * regr_syy(cpu_rate, disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_io_time' AS column_a, 'canonical_memory_usage' AS column_b, regr_count(canonical_memory_usage, disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(canonical_memory_usage, disk_io_time) >= 2 AND regr_sxx(canonical_memory_usage, disk_io_time) <> 0 AND regr_syy(canonical_memory_usage, disk_io_time) <> 0 THEN regr_sxy(canonical_memory_usage, disk_io_time) / sqrt(regr_sxx(canonical_memory_usage, disk_io_time) * regr_syy(canonical_memory_usage, disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_io_time' AS column_a, 'assigned_memory_usage' AS column_b, regr_count(assigned_memory_usage, disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(assigned_memory_usage, disk_io_time) >= 2 AND regr_sxx(assigned_memory_usage, disk_io_time) <> 0 AND regr_syy(assigned_memory_usage, disk_io_time) <> 0 THEN regr_sxy(assigned_memory_usage, disk_io_time) / sqrt(regr_sxx(assigned_memory_usage, disk_io_time) * regr_syy(assigned_memory_usage, disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_io_time' AS column_a, 'unmapped_page_cache' AS column_b, regr_count(unmapped_page_cache, disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(unmapped_page_cache, disk_io_time) >= 2 AND regr_sxx(unmapped_page_cache, disk_io_time) <> 0 AND regr_syy(unmapped_page_cache, disk_io_time) <> 0 THEN regr_sxy(unmapped_page_cache, disk_io_time) / sqrt(regr_sxx(unmapped_page_cache, disk_io_time) * regr_syy(unmapped_page_cache, disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_io_time' AS column_a, 'total_page_cache' AS column_b, regr_count(total_page_cache, disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(total_page_cache, disk_io_time) >= 2 AND regr_sxx(total_page_cache, disk_io_time) <> 0 AND regr_syy(total_page_cache, disk_io_time) <> 0 THEN regr_sxy(total_page_cache, disk_io_time) / sqrt(regr_sxx(total_page_cache, disk_io_time) * regr_syy(total_page_cache, disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_io_time' AS column_a, 'maximum_memory_usage' AS column_b, regr_count(maximum_memory_usage, disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_memory_usage, disk_io_time) >= 2 AND regr_sxx(maximum_memory_usage, disk_io_time) <> 0 AND regr_syy(maximum_memory_usage, disk_io_time) <> 0 THEN regr_sxy(maximum_memory_usage, disk_io_time) / sqrt(regr_sxx(maximum_memory_usage, disk_io_time) * regr_syy(maximum_memory_usage, disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_io_time' AS column_a, 'disk_io_time' AS column_b, regr_count(disk_io_time, disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_io_time, disk_io_time) >= 2 AND regr_sxx(disk_io_time, disk_io_time) <> 0 AND regr_syy(disk_io_time, disk_io_time) <> 0 THEN regr_sxy(disk_io_time, disk_io_time) / sqrt(regr_sxx(disk_io_time, disk_io_time) * regr_syy(disk_io_time, disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_io_time' AS column_a, 'local_disk_space_usage' AS column_b, regr_count(local_disk_space_usage, disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(local_disk_space_usage, disk_io_time) >= 2 AND regr_sxx(local_disk_space_usage, disk_io_time) <> 0 AND regr_syy(local_disk_space_usage, disk_io_time) <> 0 THEN regr_sxy(local_disk_space_usage, disk_io_time) / sqrt(regr_sxx(local_disk_space_usage, disk_io_time) * regr_syy(local_disk_space_usage, disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_io_time' AS column_a, 'maximum_cpu_rate' AS column_b, regr_count(maximum_cpu_rate, disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_cpu_rate, disk_io_time) >= 2 AND regr_sxx(maximum_cpu_rate, disk_io_time) <> 0 AND regr_syy(maximum_cpu_rate, disk_io_time) <> 0 THEN regr_sxy(maximum_cpu_rate, disk_io_time) / sqrt(regr_sxx(maximum_cpu_rate, disk_io_time) * regr_syy(maximum_cpu_rate, disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_io_time' AS column_a, 'maximum_disk_io_time' AS column_b, regr_count(maximum_disk_io_time, disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_disk_io_time, disk_io_time) >= 2 AND regr_sxx(maximum_disk_io_time, disk_io_time) <> 0 AND regr_syy(maximum_disk_io_time, disk_io_time) <> 0 THEN regr_sxy(maximum_disk_io_time, disk_io_time) / sqrt(regr_sxx(maximum_disk_io_time, disk_io_time) * regr_syy(maximum_disk_io_time, disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_io_time' AS column_a, 'cycles_per_instruction' AS column_b, regr_count(cycles_per_instruction, disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(cycles_per_instruction, disk_io_time) >= 2 AND regr_sxx(cycles_per_instruction, disk_io_time) <> 0 AND regr_syy(cycles_per_instruction, disk_io_time) <> 0 THEN regr_sxy(cycles_per_instruction, disk_io_time) / sqrt(regr_sxx(cycles_per_instruction, disk_io_time) * regr_syy(cycles_per_instruction, disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_io_time' AS column_a, 'memory_accesses_per_instruction' AS column_b, regr_count(memory_accesses_per_instruction, disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_accesses_per_instruction, disk_io_time) >= 2 AND regr_sxx(memory_accesses_per_instruction, disk_io_time) <> 0 AND regr_syy(memory_accesses_per_instruction, disk_io_time) <> 0 THEN regr_sxy(memory_accesses_per_instruction, disk_io_time) / sqrt(regr_sxx(memory_accesses_per_instruction, disk_io_time) * regr_syy(memory_accesses_per_instruction, disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_io_time' AS column_a, 'cpu_ratio_usage' AS column_b, regr_count(cpu_ratio_usage, disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_ratio_usage, disk_io_time) >= 2 AND regr_sxx(cpu_ratio_usage, disk_io_time) <> 0 AND regr_syy(cpu_ratio_usage, disk_io_time) <> 0 THEN regr_sxy(cpu_ratio_usage, disk_io_time) / sqrt(regr_sxx(cpu_ratio_usage, disk_io_time) * regr_syy(cpu_ratio_usage, disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_io_time' AS column_a, 'memory_ratio_usage' AS column_b, regr_count(memory_ratio_usage, disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_ratio_usage, disk_io_time) >= 2 AND regr_sxx(memory_ratio_usage, disk_io_time) <> 0 AND regr_syy(memory_ratio_usage, disk_io_time) <> 0 THEN regr_sxy(memory_ratio_usage, disk_io_time) / sqrt(regr_sxx(memory_ratio_usage, disk_io_time) * regr_syy(memory_ratio_usage, disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_io_time' AS column_a, 'disk_ratio_usage' AS column_b, regr_count(disk_ratio_usage, disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_ratio_usage, disk_io_time) >= 2 AND regr_sxx(disk_ratio_usage, disk_io_time) <> 0 AND regr_syy(disk_ratio_usage, disk_io_time) <> 0 THEN regr_sxy(disk_ratio_usage, disk_io_time) / sqrt(regr_sxx(disk_ratio_usage, disk_io_time) * regr_syy(disk_ratio_usage, disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_io_time' AS column_a, 'efficiency' AS column_b, regr_count(efficiency, disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency, disk_io_time) >= 2 AND regr_sxx(efficiency, disk_io_time) <> 0 AND regr_syy(efficiency, disk_io_time) <> 0 THEN regr_sxy(efficiency, disk_io_time) / sqrt(regr_sxx(efficiency, disk_io_time) * regr_syy(efficiency, disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_io_time' AS column_a, 'efficiency_next' AS column_b, regr_count(efficiency_next, disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency_next, disk_io_time) >= 2 AND regr_sxx(efficiency_next, disk_io_time) <> 0 AND regr_syy(efficiency_next, disk_io_time) <> 0 THEN regr_sxy(efficiency_next, disk_io_time) / sqrt(regr_sxx(efficiency_next, disk_io_time) * regr_syy(efficiency_next, disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'local_disk_space_usage' AS column_a, 'cpu_rate' AS column_b, regr_count(cpu_rate, local_disk_space_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_rate, local_disk_space_usage) >= 2 AND regr_sxx(cpu_rate, local_disk_space_usage) <> 0 AND regr_syy(cpu_rate, local_disk_space_usage) <> 0 THEN regr_sxy(cpu_rate, local_disk_space_usage) / sqrt(regr_sxx(cpu_rate, local_disk_space_usage) * regr_syy(cpu_rate, local_disk_space_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'local_disk_space_usage' AS column_a, 'canonical_memory_usage' AS column_b, regr_count(canonical_memory_usage, local_disk_space_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(canonical_memory_usage, local_disk_space_usage) >= 2 AND regr_sxx(canonical_memory_usage, local_disk_space_usage) <> 0 AND regr_syy(canonical_memory_usage, local_disk_space_usage) <> 0 THEN regr_sxy(canonical_memory_usage, local_disk_space_usage) / sqrt(regr_sxx(canonical_memory_usage, local_disk_space_usage) * regr_syy(canonical_memory_usage, local_disk_space_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'local_disk_space_usage' AS column_a, 'assigned_memory_usage' AS column_b, regr_count(assigned_memory_usage, local_disk_space_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(assigned_memory_usage, local_disk_space_usage) >= 2 AND regr_sxx(assigned_memory_usage, local_disk_space_usage) <> 0 AND regr_syy(assigned_memory_usage, local_disk_space_usage) <> 0 THEN regr_sxy(assigned_memory_usage, local_disk_space_usage) / sqrt(regr_sxx(assigned_memory_usage, local_disk_space_usage) * regr_syy(assigned_memory_usage, local_disk_space_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'local_disk_space_usage' AS column_a, 'unmapped_page_cache' AS column_b, regr_count(unmapped_page_cache, local_disk_space_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(unmapped_page_cache, local_disk_space_usage) >= 2 AND regr_sxx(unmapped_page_cache, local_disk_space_usage) <> 0 AND regr_syy(unmapped_page_cache, local_disk_space_usage) <> 0 THEN regr_sxy(unmapped_page_cache, local_disk_space_usage) / sqrt(regr_sxx(unmapped_page_cache, local_disk_space_usage) * regr_syy(unmapped_page_cache, local_disk_space_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'local_disk_space_usage' AS column_a, 'total_page_cache' AS column_b, regr_count(total_page_cache, local_disk_space_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(total_page_cache, local_disk_space_usage) >= 2 AND regr_sxx(total_page_cache, local_disk_space_usage) <> 0 AND regr_syy(total_page_cache, local_disk_space_usage) <> 0 THEN regr_sxy(total_page_cache, local_disk_space_usage) / sqrt(regr_sxx(total_page_cache, local_disk_space_usage) * regr_syy(total_page_cache, local_disk_space_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'local_disk_space_usage' AS column_a, 'maximum_memory_usage' AS column_b, regr_count(maximum_memory_usage, local_disk_space_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_memory_usage, local_disk_space_usage) >= 2 AND regr_sxx(maximum_memory_usage, local_disk_space_usage) <> 0 AND regr_syy(maximum_memory_usage, local_disk_space_usage) <> 0 THEN regr_sxy(maximum_memory_usage, local_disk_space_usage) / sqrt(regr_sxx(maximum_memory_usage, local_disk_space_usage) * regr_syy(maximum_memory_usage, local_disk_space_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'local_disk_space_usage' AS column_a, 'disk_io_time' AS column_b, regr_count(disk_io_time, local_disk_space_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_io_time, local_disk_space_usage) >= 2 AND regr_sxx(disk_io_time, local_disk_space_usage) <> 0 AND regr_syy(disk_io_time, local_disk_space_usage) <> 0 THEN regr_sxy(disk_io_time, local_disk_space_usage) / sqrt(regr_sxx(disk_io_time, local_disk_space_usage) * regr_syy(disk_io_time, local_disk_space_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'local_disk_space_usage' AS column_a, 'local_disk_space_usage' AS column_b, regr_count(local_disk_space_usage, local_disk_space_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(local_disk_space_usage, local_disk_space_usage) >= 2 AND regr_sxx(local_disk_space_usage, local_disk_space_usage) <> 0 AND regr_syy(local_disk_space_usage, local_disk_space_usage) <> 0 THEN regr_sxy(local_disk_space_usage, local_disk_space_usage) / sqrt(regr_sxx(local_disk_space_usage, local_disk_space_usage) * regr_syy(local_disk_space_usage, local_disk_space_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'local_disk_space_usage' AS column_a, 'maximum_cpu_rate' AS column_b, regr_count(maximum_cpu_rate, local_disk_space_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_cpu_rate, local_disk_space_usage) >= 2 AND regr_sxx(maximum_cpu_rate, local_disk_space_usage) <> 0 AND regr_syy(maximum_cpu_rate, local_disk_space_usage) <> 0 THEN regr_sxy(maximum_cpu_rate, local_disk_space_usage) / sqrt(regr_sxx(maximum_cpu_rate, local_disk_space_usage) * regr_syy(maximum_cpu_rate, local_disk_space_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'local_disk_space_usage' AS column_a, 'maximum_disk_io_time' AS column_b, regr_count(maximum_disk_io_time, local_disk_space_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_disk_io_time, local_disk_space_usage) >= 2 AND regr_sxx(maximum_disk_io_time, local_disk_space_usage) <> 0 AND regr_syy(maximum_disk_io_time, local_disk_space_usage) <> 0 THEN regr_sxy(maximum_disk_io_time, local_disk_space_usage) / sqrt(regr_sxx(maximum_disk_io_time, local_disk_space_usage) * regr_syy(maximum_disk_io_time, local_disk_space_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'local_disk_space_usage' AS column_a, 'cycles_per_instruction' AS column_b, regr_count(cycles_per_instruction, local_disk_space_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(cycles_per_instruction, local_disk_space_usage) >= 2 AND regr_sxx(cycles_per_instruction, local_disk_space_usage) <> 0 AND regr_syy(cycles_per_instruction, local_disk_space_usage) <> 0 THEN regr_sxy(cycles_per_instruction, local_disk_space_usage) / sqrt(regr_sxx(cycles_per_instruction, local_disk_space_usage) * regr_syy(cycles_per_instruction, local_disk_space_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'local_disk_space_usage' AS column_a, 'memory_accesses_per_instruction' AS column_b, regr_count(memory_accesses_per_instruction, local_disk_space_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_accesses_per_instruction, local_disk_space_usage) >= 2 AND regr_sxx(memory_accesses_per_instruction, local_disk_space_usage) <> 0 AND regr_syy(memory_accesses_per_instruction, local_disk_space_usage) <> 0 THEN regr_sxy(memory_accesses_per_instruction, local_disk_space_usage) / sqrt(regr_sxx(memory_accesses_per_instruction, local_disk_space_usage) * regr_syy(memory_accesses_per_instruction, local_disk_space_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'local_disk_space_usage' AS column_a, 'cpu_ratio_usage' AS column_b, regr_count(cpu_ratio_usage, local_disk_space_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_ratio_usage, local_disk_space_usage) >= 2 AND regr_sxx(cpu_ratio_usage, local_disk_space_usage) <> 0 AND regr_syy(cpu_ratio_usage, local_disk_space_usage) <> 0 THEN regr_sxy(cpu_ratio_usage, local_disk_space_usage) / sqrt(regr_sxx(cpu_ratio_usage, local_disk_space_usage) * regr_syy(cpu_ratio_usage, local_disk_space_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'local_disk_space_usage' AS column_a, 'memory_ratio_usage' AS column_b, regr_count(memory_ratio_usage, local_disk_space_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_ratio_usage, local_disk_space_usage) >= 2 AND regr_sxx(memory_ratio_usage, local_disk_space_usage) <> 0 AND regr_syy(memory_ratio_usage, local_disk_space_usage) <> 0 THEN regr_sxy(memory_ratio_usage, local_disk_space_usage) / sqrt(regr_sxx(memory_ratio_usage, local_disk_space_usage) * regr_syy(memory_ratio_usage, local_disk_space_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'local_disk_space_usage' AS column_a, 'disk_ratio_usage' AS column_b, regr_count(disk_ratio_usage, local_disk_space_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_ratio_usage, local_disk_space_usage) >= 2 AND regr_sxx(disk_ratio_usage, local_disk_space_usage) <> 0 AND regr_syy(disk_ratio_usage, local_disk_space_usage) <> 0 THEN regr_sxy(disk_ratio_usage, local_disk_space_usage) / sqrt(regr_sxx(disk_ratio_usage, local_disk_space_usage) * regr_syy(disk_ratio_usage, local_disk_space_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'local_disk_space_usage' AS column_a, 'efficiency' AS column_b, regr_count(efficiency, local_disk_space_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency, local_disk_space_usage) >= 2 AND regr_sxx(efficiency, local_disk_space_usage) <> 0 AND regr_syy(efficiency, local_disk_space_usage) <> 0 THEN regr_sxy(efficiency, local_disk_space_usage) / sqrt(regr_sxx(efficiency, local_disk_space_usage) * regr_syy(efficiency, local_disk_space_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'local_disk_space_usage' AS column_a, 'efficiency_next' AS column_b, regr_count(efficiency_next, local_disk_space_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency_next, local_disk_space_usage) >= 2 AND regr_sxx(efficiency_next, local_disk_space_usage) <> 0 AND regr_syy(efficiency_next, local_disk_space_usage) <> 0 THEN regr_sxy(efficiency_next, local_disk_space_usage) / sqrt(regr_sxx(efficiency_next, local_disk_space_usage) * regr_syy(efficiency_next, local_disk_space_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_cpu_rate' AS column_a, 'cpu_rate' AS column_b, regr_count(cpu_rate, maximum_cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_rate, maximum_cpu_rate) >= 2 AND regr_sxx(cpu_rate, maximum_cpu_rate) <> 0 AND regr_syy(cpu_rate, maximum_cpu_rate) <> 0 THEN regr_sxy(cpu_rate, maximum_cpu_rate) / sqrt(regr_sxx(cpu_rate, maximum_cpu_rate) * regr_syy(cpu_rate, maximum_cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_cpu_rate' AS column_a, 'canonical_memory_usage' AS column_b, regr_count(canonical_memory_usage, maximum_cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(canonical_memory_usage, maximum_cpu_rate) >= 2 AND regr_sxx(canonical_memory_usage, maximum_cpu_rate) <> 0 AND regr_syy(canonical_memory_usage, maximum_cpu_rate) <> 0 THEN regr_sxy(canonical_memory_usage, maximum_cpu_rate) / sqrt(regr_sxx(canonical_memory_usage, maximum_cpu_rate) * regr_syy(canonical_memory_usage, maximum_cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_cpu_rate' AS column_a, 'assigned_memory_usage' AS column_b, regr_count(assigned_memory_usage, maximum_cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(assigned_memory_usage, maximum_cpu_rate) >= 2 AND regr_sxx(assigned_memory_usage, maximum_cpu_rate) <> 0 AND regr_syy(assigned_memory_usage, maximum_cpu_rate) <> 0 THEN regr_sxy(assigned_memory_usage, maximum_cpu_rate) / sqrt(regr_sxx(assigned_memory_usage, maximum_cpu_rate) * regr_syy(assigned_memory_usage, maximum_cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_cpu_rate' AS column_a, 'unmapped_page_cache' AS column_b, regr_count(unmapped_page_cache, maximum_cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(unmapped_page_cache, maximum_cpu_rate) >= 2 AND regr_sxx(unmapped_page_cache, maximum_cpu_rate) <> 0 AND regr_syy(unmapped_page_cache, maximum_cpu_rate) <> 0 THEN regr_sxy(unmapped_page_cache, maximum_cpu_rate) / sqrt(regr_sxx(unmapped_page_cache, maximum_cpu_rate) * regr_syy(unmapped_page_cache, maximum_cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_cpu_rate' AS column_a, 'total_page_cache' AS column_b, regr_count(total_page_cache, maximum_cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(total_page_cache, maximum_cpu_rate) >= 2 AND regr_sxx(total_page_cache, maximum_cpu_rate) <> 0 AND regr_syy(total_page_cache, maximum_cpu_rate) <> 0 THEN regr_sxy(total_page_cache, maximum_cpu_rate) / sqrt(regr_sxx(total_page_cache, maximum_cpu_rate) * regr_syy(total_page_cache, maximum_cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_cpu_rate' AS column_a, 'maximum_memory_usage' AS column_b, regr_count(maximum_memory_usage, maximum_cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_memory_usage, maximum_cpu_rate) >= 2 AND regr_sxx(maximum_memory_usage, maximum_cpu_rate) <> 0 AND regr_syy(maximum_memory_usage, maximum_cpu_rate) <> 0 THEN regr_sxy(maximum_memory_usage, maximum_cpu_rate) / sqrt(regr_sxx(maximum_memory_usage, maximum_cpu_rate) * regr_syy(maximum_memory_usage, maximum_cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_cpu_rate' AS column_a, 'disk_io_time' AS column_b, regr_count(disk_io_time, maximum_cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_io_time, maximum_cpu_rate) >= 2 AND regr_sxx(disk_io_time, maximum_cpu_rate) <> 0 AND regr_syy(disk_io_time, maximum_cpu_rate) <> 0 THEN regr_sxy(disk_io_time, maximum_cpu_rate) / sqrt(regr_sxx(disk_io_time, maximum_cpu_rate) * regr_syy(disk_io_time, maximum_cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_cpu_rate' AS column_a, 'local_disk_space_usage' AS column_b, regr_count(local_disk_space_usage, maximum_cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(local_disk_space_usage, maximum_cpu_rate) >= 2 AND regr_sxx(local_disk_space_usage, maximum_cpu_rate) <> 0 AND regr_syy(local_disk_space_usage, maximum_cpu_rate) <> 0 THEN regr_sxy(local_disk_space_usage, maximum_cpu_rate) / sqrt(regr_sxx(local_disk_space_usage, maximum_cpu_rate) * regr_syy(local_disk_space_usage, maximum_cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_cpu_rate' AS column_a, 'maximum_cpu_rate' AS column_b, regr_count(maximum_cpu_rate, maximum_cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_cpu_rate, maximum_cpu_rate) >= 2 AND regr_sxx(maximum_cpu_rate, maximum_cpu_rate) <> 0 AND regr_syy(maximum_cpu_rate, maximum_cpu_rate) <> 0 THEN regr_sxy(maximum_cpu_rate, maximum_cpu_rate) / sqrt(regr_sxx(maximum_cpu_rate, maximum_cpu_rate) * regr_syy(maximum_cpu_rate, maximum_cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_cpu_rate' AS column_a, 'maximum_disk_io_time' AS column_b, regr_count(maximum_disk_io_time, maximum_cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_disk_io_time, maximum_cpu_rate) >= 2 AND regr_sxx(maximum_disk_io_time, maximum_cpu_rate) <> 0 AND regr_syy(maximum_disk_io_time, maximum_cpu_rate) <> 0 THEN regr_sxy(maximum_disk_io_time, maximum_cpu_rate) / sqrt(regr_sxx(maximum_disk_io_time, maximum_cpu_rate) * regr_syy(maximum_disk_io_time, maximum_cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_cpu_rate' AS column_a, 'cycles_per_instruction' AS column_b, regr_count(cycles_per_instruction, maximum_cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(cycles_per_instruction, maximum_cpu_rate) >= 2 AND regr_sxx(cycles_per_instruction, maximum_cpu_rate) <> 0 AND regr_syy(cycles_per_instruction, maximum_cpu_rate) <> 0 THEN regr_sxy(cycles_per_instruction, maximum_cpu_rate) / sqrt(regr_sxx(cycles_per_instruction, maximum_cpu_rate) * regr_syy(cycles_per_instruction, maximum_cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_cpu_rate' AS column_a, 'memory_accesses_per_instruction' AS column_b, regr_count(memory_accesses_per_instruction, maximum_cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_accesses_per_instruction, maximum_cpu_rate) >= 2 AND regr_sxx(memory_accesses_per_instruction, maximum_cpu_rate) <> 0 AND regr_syy(memory_accesses_per_instruction, maximum_cpu_rate) <> 0 THEN regr_sxy(memory_accesses_per_instruction, maximum_cpu_rate) / sqrt(regr_sxx(memory_accesses_per_instruction, maximum_cpu_rate) * regr_syy(memory_accesses_per_instruction, maximum_cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_cpu_rate' AS column_a, 'cpu_ratio_usage' AS column_b, regr_count(cpu_ratio_usage, maximum_cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_ratio_usage, maximum_cpu_rate) >= 2 AND regr_sxx(cpu_ratio_usage, maximum_cpu_rate) <> 0 AND regr_syy(cpu_ratio_usage, maximum_cpu_rate) <> 0 THEN regr_sxy(cpu_ratio_usage, maximum_cpu_rate) / sqrt(regr_sxx(cpu_ratio_usage, maximum_cpu_rate) * regr_syy(cpu_ratio_usage, maximum_cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_cpu_rate' AS column_a, 'memory_ratio_usage' AS column_b, regr_count(memory_ratio_usage, maximum_cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_ratio_usage, maximum_cpu_rate) >= 2 AND regr_sxx(memory_ratio_usage, maximum_cpu_rate) <> 0 AND regr_syy(memory_ratio_usage, maximum_cpu_rate) <> 0 THEN regr_sxy(memory_ratio_usage, maximum_cpu_rate) / sqrt(regr_sxx(memory_ratio_usage, maximum_cpu_rate) * regr_syy(memory_ratio_usage, maximum_cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_cpu_rate' AS column_a, 'disk_ratio_usage' AS column_b, regr_count(disk_ratio_usage, maximum_cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_ratio_usage, maximum_cpu_rate) >= 2 AND regr_sxx(disk_ratio_usage, maximum_cpu_rate) <> 0 AND regr_syy(disk_ratio_usage, maximum_cpu_rate) <> 0 THEN regr_sxy(disk_ratio_usage, maximum_cpu_rate) / sqrt(regr_sxx(disk_ratio_usage, maximum_cpu_rate) * regr_syy(disk_ratio_usage, maximum_cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_cpu_rate' AS column_a, 'efficiency' AS column_b, regr_count(efficiency, maximum_cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency, maximum_cpu_rate) >= 2 AND regr_sxx(efficiency, maximum_cpu_rate) <> 0 AND regr_syy(efficiency, maximum_cpu_rate) <> 0 THEN regr_sxy(efficiency, maximum_cpu_rate) / sqrt(regr_sxx(efficiency, maximum_cpu_rate) * regr_syy(efficiency, maximum_cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_cpu_rate' AS column_a, 'efficiency_next' AS column_b, regr_count(efficiency_next, maximum_cpu_rate)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency_next, maximum_cpu_rate) >= 2 AND regr_sxx(efficiency_next, maximum_cpu_rate) <> 0 AND regr_syy(efficiency_next, maximum_cpu_rate) <> 0 THEN regr_sxy(efficiency_next, maximum_cpu_rate) / sqrt(regr_sxx(efficiency_next, maximum_cpu_rate) * regr_syy(efficiency_next, maximum_cpu_rate)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_disk_io_time' AS column_a, 'cpu_rate' AS column_b, regr_count(cpu_rate, maximum_disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_rate, maximum_disk_io_time) >= 2 AND regr_sxx(cpu_rate, maximum_disk_io_time) <> 0 AND regr_syy(cpu_rate, maximum_disk_io_time) <> 0 THEN regr_sxy(cpu_rate, maximum_disk_io_time) / sqrt(regr_sxx(cpu_rate, maximum_disk_io_time) * regr_syy(cpu_rate, maximum_disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_disk_io_time' AS column_a, 'canonical_memory_usage' AS column_b, regr_count(canonical_memory_usage, maximum_disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(canonical_memory_usage, maximum_disk_io_time) >= 2 AND regr_sxx(canonical_memory_usage, maximum_disk_io_time) <> 0 AND regr_syy(canonical_memory_usage, maximum_disk_io_time) <> 0 THEN regr_sxy(canonical_memory_usage, maximum_disk_io_time) / sqrt(regr_sxx(canonical_memory_usage, maximum_disk_io_time) * regr_syy(canonical_memory_usage, maximum_disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_disk_io_time' AS column_a, 'assigned_memory_usage' AS column_b, regr_count(assigned_memory_usage, maximum_disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(assigned_memory_usage, maximum_disk_io_time) >= 2 AND regr_sxx(assigned_memory_usage, maximum_disk_io_time) <> 0 AND regr_syy(assigned_memory_usage, maximum_disk_io_time) <> 0 THEN regr_sxy(assigned_memory_usage, maximum_disk_io_time) / sqrt(regr_sxx(assigned_memory_usage, maximum_disk_io_time) * regr_syy(assigned_memory_usage, maximum_disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_disk_io_time' AS column_a, 'unmapped_page_cache' AS column_b, regr_count(unmapped_page_cache, maximum_disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(unmapped_page_cache, maximum_disk_io_time) >= 2 AND regr_sxx(unmapped_page_cache, maximum_disk_io_time) <> 0 AND regr_syy(unmapped_page_cache, maximum_disk_io_time) <> 0 THEN regr_sxy(unmapped_page_cache, maximum_disk_io_time) / sqrt(regr_sxx(unmapped_page_cache, maximum_disk_io_time) * regr_syy(unmapped_page_cache, maximum_disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_disk_io_time' AS column_a, 'total_page_cache' AS column_b, regr_count(total_page_cache, maximum_disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(total_page_cache, maximum_disk_io_time) >= 2 AND regr_sxx(total_page_cache, maximum_disk_io_time) <> 0 AND regr_syy(total_page_cache, maximum_disk_io_time) <> 0 THEN regr_sxy(total_page_cache, maximum_disk_io_time) / sqrt(regr_sxx(total_page_cache, maximum_disk_io_time) * regr_syy(total_page_cache, maximum_disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_disk_io_time' AS column_a, 'maximum_memory_usage' AS column_b, regr_count(maximum_memory_usage, maximum_disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_memory_usage, maximum_disk_io_time) >= 2 AND regr_sxx(maximum_memory_usage, maximum_disk_io_time) <> 0 AND regr_syy(maximum_memory_usage, maximum_disk_io_time) <> 0 THEN regr_sxy(maximum_memory_usage, maximum_disk_io_time) / sqrt(regr_sxx(maximum_memory_usage, maximum_disk_io_time) * regr_syy(maximum_memory_usage, maximum_disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_disk_io_time' AS column_a, 'disk_io_time' AS column_b, regr_count(disk_io_time, maximum_disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_io_time, maximum_disk_io_time) >= 2 AND regr_sxx(disk_io_time, maximum_disk_io_time) <> 0 AND regr_syy(disk_io_time, maximum_disk_io_time) <> 0 THEN regr_sxy(disk_io_time, maximum_disk_io_time) / sqrt(regr_sxx(disk_io_time, maximum_disk_io_time) * regr_syy(disk_io_time, maximum_disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_disk_io_time' AS column_a, 'local_disk_space_usage' AS column_b, regr_count(local_disk_space_usage, maximum_disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(local_disk_space_usage, maximum_disk_io_time) >= 2 AND regr_sxx(local_disk_space_usage, maximum_disk_io_time) <> 0 AND regr_syy(local_disk_space_usage, maximum_disk_io_time) <> 0 THEN regr_sxy(local_disk_space_usage, maximum_disk_io_time) / sqrt(regr_sxx(local_disk_space_usage, maximum_disk_io_time) * regr_syy(local_disk_space_usage, maximum_disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_disk_io_time' AS column_a, 'maximum_cpu_rate' AS column_b, regr_count(maximum_cpu_rate, maximum_disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_cpu_rate, maximum_disk_io_time) >= 2 AND regr_sxx(maximum_cpu_rate, maximum_disk_io_time) <> 0 AND regr_syy(maximum_cpu_rate, maximum_disk_io_time) <> 0 THEN regr_sxy(maximum_cpu_rate, maximum_disk_io_time) / sqrt(regr_sxx(maximum_cpu_rate, maximum_disk_io_time) * regr_syy(maximum_cpu_rate, maximum_disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_disk_io_time' AS column_a, 'maximum_disk_io_time' AS column_b, regr_count(maximum_disk_io_time, maximum_disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_disk_io_time, maximum_disk_io_time) >= 2 AND regr_sxx(maximum_disk_io_time, maximum_disk_io_time) <> 0 AND regr_syy(maximum_disk_io_time, maximum_disk_io_time) <> 0 THEN regr_sxy(maximum_disk_io_time, maximum_disk_io_time) / sqrt(regr_sxx(maximum_disk_io_time, maximum_disk_io_time) * regr_syy(maximum_disk_io_time, maximum_disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_disk_io_time' AS column_a, 'cycles_per_instruction' AS column_b, regr_count(cycles_per_instruction, maximum_disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(cycles_per_instruction, maximum_disk_io_time) >= 2 AND regr_sxx(cycles_per_instruction, maximum_disk_io_time) <> 0 AND regr_syy(cycles_per_instruction, maximum_disk_io_time) <> 0 THEN regr_sxy(cycles_per_instruction, maximum_disk_io_time) / sqrt(regr_sxx(cycles_per_instruction, maximum_disk_io_time) * regr_syy(cycles_per_instruction, maximum_disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_disk_io_time' AS column_a, 'memory_accesses_per_instruction' AS column_b, regr_count(memory_accesses_per_instruction, maximum_disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_accesses_per_instruction, maximum_disk_io_time) >= 2 AND regr_sxx(memory_accesses_per_instruction, maximum_disk_io_time) <> 0 AND regr_syy(memory_accesses_per_instruction, maximum_disk_io_time) <> 0 THEN regr_sxy(memory_accesses_per_instruction, maximum_disk_io_time) / sqrt(regr_sxx(memory_accesses_per_instruction, maximum_disk_io_time) * regr_syy(memory_accesses_per_instruction, maximum_disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_disk_io_time' AS column_a, 'cpu_ratio_usage' AS column_b, regr_count(cpu_ratio_usage, maximum_disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_ratio_usage, maximum_disk_io_time) >= 2 AND regr_sxx(cpu_ratio_usage, maximum_disk_io_time) <> 0 AND regr_syy(cpu_ratio_usage, maximum_disk_io_time) <> 0 THEN regr_sxy(cpu_ratio_usage, maximum_disk_io_time) / sqrt(regr_sxx(cpu_ratio_usage, maximum_disk_io_time) * regr_syy(cpu_ratio_usage, maximum_disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_disk_io_time' AS column_a, 'memory_ratio_usage' AS column_b, regr_count(memory_ratio_usage, maximum_disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_ratio_usage, maximum_disk_io_time) >= 2 AND regr_sxx(memory_ratio_usage, maximum_disk_io_time) <> 0 AND regr_syy(memory_ratio_usage, maximum_disk_io_time) <> 0 THEN regr_sxy(memory_ratio_usage, maximum_disk_io_time) / sqrt(regr_sxx(memory_ratio_usage, maximum_disk_io_time) * regr_syy(memory_ratio_usage, maximum_disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_disk_io_time' AS column_a, 'disk_ratio_usage' AS column_b, regr_count(disk_ratio_usage, maximum_disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_ratio_usage, maximum_disk_io_time) >= 2 AND regr_sxx(disk_ratio_usage, maximum_disk_io_time) <> 0 AND regr_syy(disk_ratio_usage, maximum_disk_io_time) <> 0 THEN regr_sxy(disk_ratio_usage, maximum_disk_io_time) / sqrt(regr_sxx(disk_ratio_usage, maximum_disk_io_time) * regr_syy(disk_ratio_usage, maximum_disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_disk_io_time' AS column_a, 'efficiency' AS column_b, regr_count(efficiency, maximum_disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency, maximum_disk_io_time) >= 2 AND regr_sxx(efficiency, maximum_disk_io_time) <> 0 AND regr_syy(efficiency, maximum_disk_io_time) <> 0 THEN regr_sxy(efficiency, maximum_disk_io_time) / sqrt(regr_sxx(efficiency, maximum_disk_io_time) * regr_syy(efficiency, maximum_disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'maximum_disk_io_time' AS column_a, 'efficiency_next' AS column_b, regr_count(efficiency_next, maximum_disk_io_time)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency_next, maximum_disk_io_time) >= 2 AND regr_sxx(efficiency_next, maximum_disk_io_time) <> 0 AND regr_syy(efficiency_next, maximum_disk_io_time) <> 0 THEN regr_sxy(efficiency_next, maximum_disk_io_time) / sqrt(regr_sxx(efficiency_next, maximum_disk_io_time) * regr_syy(efficiency_next, maximum_disk_io_time)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cycles_per_instruction' AS column_a, 'cpu_rate' AS column_b, regr_count(cpu_rate, cycles_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_rate, cycles_per_instruction) >= 2 AND regr_sxx(cpu_rate, cycles_per_instruction) <> 0 AND regr_syy(cpu_rate, cycles_per_instruction) <> 0 THEN regr_sxy(cpu_rate, cycles_per_instruction) / sqrt(regr_sxx(cpu_rate, cycles_per_instruction) * regr_syy(cpu_rate, cycles_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cycles_per_instruction' AS column_a, 'canonical_memory_usage' AS column_b, regr_count(canonical_memory_usage, cycles_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(canonical_memory_usage, cycles_per_instruction) >= 2 AND regr_sxx(canonical_memory_usage, cycles_per_instruction) <> 0 AND regr_syy(canonical_memory_usage, cycles_per_instruction) <> 0 THEN regr_sxy(canonical_memory_usage, cycles_per_instruction) / sqrt(regr_sxx(canonical_memory_usage, cycles_per_instruction) * regr_syy(canonical_memory_usage, cycles_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cycles_per_instruction' AS column_a, 'assigned_memory_usage' AS column_b, regr_count(assigned_memory_usage, cycles_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(assigned_memory_usage, cycles_per_instruction) >= 2 AND regr_sxx(assigned_memory_usage, cycles_per_instruction) <> 0 AND regr_syy(assigned_memory_usage, cycles_per_instruction) <> 0 THEN regr_sxy(assigned_memory_usage, cycles_per_instruction) / sqrt(regr_sxx(assigned_memory_usage, cycles_per_instruction) * regr_syy(assigned_memory_usage, cycles_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cycles_per_instruction' AS column_a, 'unmapped_page_cache' AS column_b, regr_count(unmapped_page_cache, cycles_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(unmapped_page_cache, cycles_per_instruction) >= 2 AND regr_sxx(unmapped_page_cache, cycles_per_instruction) <> 0 AND regr_syy(unmapped_page_cache, cycles_per_instruction) <> 0 THEN regr_sxy(unmapped_page_cache, cycles_per_instruction) / sqrt(regr_sxx(unmapped_page_cache, cycles_per_instruction) * regr_syy(unmapped_page_cache, cycles_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cycles_per_instruction' AS column_a, 'total_page_cache' AS column_b, regr_count(total_page_cache, cycles_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(total_page_cache, cycles_per_instruction) >= 2 AND regr_sxx(total_page_cache, cycles_per_instruction) <> 0 AND regr_syy(total_page_cache, cycles_per_instruction) <> 0 THEN regr_sxy(total_page_cache, cycles_per_instruction) / sqrt(regr_sxx(total_page_cache, cycles_per_instruction) * regr_syy(total_page_cache, cycles_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cycles_per_instruction' AS column_a, 'maximum_memory_usage' AS column_b, regr_count(maximum_memory_usage, cycles_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_memory_usage, cycles_per_instruction) >= 2 AND regr_sxx(maximum_memory_usage, cycles_per_instruction) <> 0 AND regr_syy(maximum_memory_usage, cycles_per_instruction) <> 0 THEN regr_sxy(maximum_memory_usage, cycles_per_instruction) / sqrt(regr_sxx(maximum_memory_usage, cycles_per_instruction) * regr_syy(maximum_memory_usage, cycles_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cycles_per_instruction' AS column_a, 'disk_io_time' AS column_b, regr_count(disk_io_time, cycles_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_io_time, cycles_per_instruction) >= 2 AND regr_sxx(disk_io_time, cycles_per_instruction) <> 0 AND regr_syy(disk_io_time, cycles_per_instruction) <> 0 THEN regr_sxy(disk_io_time, cycles_per_instruction) / sqrt(regr_sxx(disk_io_time, cycles_per_instruction) * regr_syy(disk_io_time, cycles_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cycles_per_instruction' AS column_a, 'local_disk_space_usage' AS column_b, regr_count(local_disk_space_usage, cycles_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(local_disk_space_usage, cycles_per_instruction) >= 2 AND regr_sxx(local_disk_space_usage, cycles_per_instruction) <> 0 AND regr_syy(local_disk_space_usage, cycles_per_instruction) <> 0 THEN regr_sxy(local_disk_space_usage, cycles_per_instruction) / sqrt(regr_sxx(local_disk_space_usage, cycles_per_instruction) * regr_syy(local_disk_space_usage, cycles_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cycles_per_instruction' AS column_a, 'maximum_cpu_rate' AS column_b, regr_count(maximum_cpu_rate, cycles_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_cpu_rate, cycles_per_instruction) >= 2 AND regr_sxx(maximum_cpu_rate, cycles_per_instruction) <> 0 AND regr_syy(maximum_cpu_rate, cycles_per_instruction) <> 0 THEN regr_sxy(maximum_cpu_rate, cycles_per_instruction) / sqrt(regr_sxx(maximum_cpu_rate, cycles_per_instruction) * regr_syy(maximum_cpu_rate, cycles_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cycles_per_instruction' AS column_a, 'maximum_disk_io_time' AS column_b, regr_count(maximum_disk_io_time, cycles_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_disk_io_time, cycles_per_instruction) >= 2 AND regr_sxx(maximum_disk_io_time, cycles_per_instruction) <> 0 AND regr_syy(maximum_disk_io_time, cycles_per_instruction) <> 0 THEN regr_sxy(maximum_disk_io_time, cycles_per_instruction) / sqrt(regr_sxx(maximum_disk_io_time, cycles_per_instruction) * regr_syy(maximum_disk_io_time, cycles_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cycles_per_instruction' AS column_a, 'cycles_per_instruction' AS column_b, regr_count(cycles_per_instruction, cycles_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(cycles_per_instruction, cycles_per_instruction) >= 2 AND regr_sxx(cycles_per_instruction, cycles_per_instruction) <> 0 AND regr_syy(cycles_per_instruction, cycles_per_instruction) <> 0 THEN regr_sxy(cycles_per_instruction, cycles_per_instruction) / sqrt(regr_sxx(cycles_per_instruction, cycles_per_instruction) * regr_syy(cycles_per_instruction, cycles_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cycles_per_instruction' AS column_a, 'memory_accesses_per_instruction' AS column_b, regr_count(memory_accesses_per_instruction, cycles_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_accesses_per_instruction, cycles_per_instruction) >= 2 AND regr_sxx(memory_accesses_per_instruction, cycles_per_instruction) <> 0 AND regr_syy(memory_accesses_per_instruction, cycles_per_instruction) <> 0 THEN regr_sxy(memory_accesses_per_instruction, cycles_per_instruction) / sqrt(regr_sxx(memory_accesses_per_instruction, cycles_per_instruction) * regr_syy(memory_accesses_per_instruction, cycles_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cycles_per_instruction' AS column_a, 'cpu_ratio_usage' AS column_b, regr_count(cpu_ratio_usage, cycles_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_ratio_usage, cycles_per_instruction) >= 2 AND regr_sxx(cpu_ratio_usage, cycles_per_instruction) <> 0 AND regr_syy(cpu_ratio_usage, cycles_per_instruction) <> 0 THEN regr_sxy(cpu_ratio_usage, cycles_per_instruction) / sqrt(regr_sxx(cpu_ratio_usage, cycles_per_instruction) * regr_syy(cpu_ratio_usage, cycles_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cycles_per_instruction' AS column_a, 'memory_ratio_usage' AS column_b, regr_count(memory_ratio_usage, cycles_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_ratio_usage, cycles_per_instruction) >= 2 AND regr_sxx(memory_ratio_usage, cycles_per_instruction) <> 0 AND regr_syy(memory_ratio_usage, cycles_per_instruction) <> 0 THEN regr_sxy(memory_ratio_usage, cycles_per_instruction) / sqrt(regr_sxx(memory_ratio_usage, cycles_per_instruction) * regr_syy(memory_ratio_usage, cycles_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cycles_per_instruction' AS column_a, 'disk_ratio_usage' AS column_b, regr_count(disk_ratio_usage, cycles_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_ratio_usage, cycles_per_instruction) >= 2 AND regr_sxx(disk_ratio_usage, cycles_per_instruction) <> 0 AND regr_syy(disk_ratio_usage, cycles_per_instruction) <> 0 THEN regr_sxy(disk_ratio_usage, cycles_per_instruction) / sqrt(regr_sxx(disk_ratio_usage, cycles_per_instruction) * regr_syy(disk_ratio_usage, cycles_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cycles_per_instruction' AS column_a, 'efficiency' AS column_b, regr_count(efficiency, cycles_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency, cycles_per_instruction) >= 2 AND regr_sxx(efficiency, cycles_per_instruction) <> 0 AND regr_syy(efficiency, cycles_per_instruction) <> 0 THEN regr_sxy(efficiency, cycles_per_instruction) / sqrt(regr_sxx(efficiency, cycles_per_instruction) * regr_syy(efficiency, cycles_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cycles_per_instruction' AS column_a, 'efficiency_next' AS column_b, regr_count(efficiency_next, cycles_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency_next, cycles_per_instruction) >= 2 AND regr_sxx(efficiency_next, cycles_per_instruction) <> 0 AND regr_syy(efficiency_next, cycles_per_instruction) <> 0 THEN regr_sxy(efficiency_next, cycles_per_instruction) / sqrt(regr_sxx(efficiency_next, cycles_per_instruction) * regr_syy(efficiency_next, cycles_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_accesses_per_instruction' AS column_a, 'cpu_rate' AS column_b, regr_count(cpu_rate, memory_accesses_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_rate, memory_accesses_per_instruction) >= 2 AND regr_sxx(cpu_rate, memory_accesses_per_instruction) <> 0 AND regr_syy(cpu_rate, memory_accesses_per_instruction) <> 0 THEN regr_sxy(cpu_rate, memory_accesses_per_instruction) / sqrt(regr_sxx(cpu_rate, memory_accesses_per_instruction) * regr_syy(cpu_rate, memory_accesses_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_accesses_per_instruction' AS column_a, 'canonical_memory_usage' AS column_b, regr_count(canonical_memory_usage, memory_accesses_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(canonical_memory_usage, memory_accesses_per_instruction) >= 2 AND regr_sxx(canonical_memory_usage, memory_accesses_per_instruction) <> 0 AND regr_syy(canonical_memory_usage, memory_accesses_per_instruction) <> 0 THEN regr_sxy(canonical_memory_usage, memory_accesses_per_instruction) / sqrt(regr_sxx(canonical_memory_usage, memory_accesses_per_instruction) * regr_syy(canonical_memory_usage, memory_accesses_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_accesses_per_instruction' AS column_a, 'assigned_memory_usage' AS column_b, regr_count(assigned_memory_usage, memory_accesses_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(assigned_memory_usage, memory_accesses_per_instruction) >= 2 AND regr_sxx(assigned_memory_usage, memory_accesses_per_instruction) <> 0 AND regr_syy(assigned_memory_usage, memory_accesses_per_instruction) <> 0 THEN regr_sxy(assigned_memory_usage, memory_accesses_per_instruction) / sqrt(regr_sxx(assigned_memory_usage, memory_accesses_per_instruction) * regr_syy(assigned_memory_usage, memory_accesses_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_accesses_per_instruction' AS column_a, 'unmapped_page_cache' AS column_b, regr_count(unmapped_page_cache, memory_accesses_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(unmapped_page_cache, memory_accesses_per_instruction) >= 2 AND regr_sxx(unmapped_page_cache, memory_accesses_per_instruction) <> 0 AND regr_syy(unmapped_page_cache, memory_accesses_per_instruction) <> 0 THEN regr_sxy(unmapped_page_cache, memory_accesses_per_instruction) / sqrt(regr_sxx(unmapped_page_cache, memory_accesses_per_instruction) * regr_syy(unmapped_page_cache, memory_accesses_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_accesses_per_instruction' AS column_a, 'total_page_cache' AS column_b, regr_count(total_page_cache, memory_accesses_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(total_page_cache, memory_accesses_per_instruction) >= 2 AND regr_sxx(total_page_cache, memory_accesses_per_instruction) <> 0 AND regr_syy(total_page_cache, memory_accesses_per_instruction) <> 0 THEN regr_sxy(total_page_cache, memory_accesses_per_instruction) / sqrt(regr_sxx(total_page_cache, memory_accesses_per_instruction) * regr_syy(total_page_cache, memory_accesses_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_accesses_per_instruction' AS column_a, 'maximum_memory_usage' AS column_b, regr_count(maximum_memory_usage, memory_accesses_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_memory_usage, memory_accesses_per_instruction) >= 2 AND regr_sxx(maximum_memory_usage, memory_accesses_per_instruction) <> 0 AND regr_syy(maximum_memory_usage, memory_accesses_per_instruction) <> 0 THEN regr_sxy(maximum_memory_usage, memory_accesses_per_instruction) / sqrt(regr_sxx(maximum_memory_usage, memory_accesses_per_instruction) * regr_syy(maximum_memory_usage, memory_accesses_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_accesses_per_instruction' AS column_a, 'disk_io_time' AS column_b, regr_count(disk_io_time, memory_accesses_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_io_time, memory_accesses_per_instruction) >= 2 AND regr_sxx(disk_io_time, memory_accesses_per_instruction) <> 0 AND regr_syy(disk_io_time, memory_accesses_per_instruction) <> 0 THEN regr_sxy(disk_io_time, memory_accesses_per_instruction) / sqrt(regr_sxx(disk_io_time, memory_accesses_per_instruction) * regr_syy(disk_io_time, memory_accesses_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_accesses_per_instruction' AS column_a, 'local_disk_space_usage' AS column_b, regr_count(local_disk_space_usage, memory_accesses_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(local_disk_space_usage, memory_accesses_per_instruction) >= 2 AND regr_sxx(local_disk_space_usage, memory_accesses_per_instruction) <> 0 AND regr_syy(local_disk_space_usage, memory_accesses_per_instruction) <> 0 THEN regr_sxy(local_disk_space_usage, memory_accesses_per_instruction) / sqrt(regr_sxx(local_disk_space_usage, memory_accesses_per_instruction) * regr_syy(local_disk_space_usage, memory_accesses_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_accesses_per_instruction' AS column_a, 'maximum_cpu_rate' AS column_b, regr_count(maximum_cpu_rate, memory_accesses_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_cpu_rate, memory_accesses_per_instruction) >= 2 AND regr_sxx(maximum_cpu_rate, memory_accesses_per_instruction) <> 0 AND regr_syy(maximum_cpu_rate, memory_accesses_per_instruction) <> 0 THEN regr_sxy(maximum_cpu_rate, memory_accesses_per_instruction) / sqrt(regr_sxx(maximum_cpu_rate, memory_accesses_per_instruction) * regr_syy(maximum_cpu_rate, memory_accesses_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_accesses_per_instruction' AS column_a, 'maximum_disk_io_time' AS column_b, regr_count(maximum_disk_io_time, memory_accesses_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_disk_io_time, memory_accesses_per_instruction) >= 2 AND regr_sxx(maximum_disk_io_time, memory_accesses_per_instruction) <> 0 AND regr_syy(maximum_disk_io_time, memory_accesses_per_instruction) <> 0 THEN regr_sxy(maximum_disk_io_time, memory_accesses_per_instruction) / sqrt(regr_sxx(maximum_disk_io_time, memory_accesses_per_instruction) * regr_syy(maximum_disk_io_time, memory_accesses_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_accesses_per_instruction' AS column_a, 'cycles_per_instruction' AS column_b, regr_count(cycles_per_instruction, memory_accesses_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(cycles_per_instruction, memory_accesses_per_instruction) >= 2 AND regr_sxx(cycles_per_instruction, memory_accesses_per_instruction) <> 0 AND regr_syy(cycles_per_instruction, memory_accesses_per_instruction) <> 0 THEN regr_sxy(cycles_per_instruction, memory_accesses_per_instruction) / sqrt(regr_sxx(cycles_per_instruction, memory_accesses_per_instruction) * regr_syy(cycles_per_instruction, memory_accesses_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_accesses_per_instruction' AS column_a, 'memory_accesses_per_instruction' AS column_b, regr_count(memory_accesses_per_instruction, memory_accesses_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_accesses_per_instruction, memory_accesses_per_instruction) >= 2 AND regr_sxx(memory_accesses_per_instruction, memory_accesses_per_instruction) <> 0 AND regr_syy(memory_accesses_per_instruction, memory_accesses_per_instruction) <> 0 THEN regr_sxy(memory_accesses_per_instruction, memory_accesses_per_instruction) / sqrt(regr_sxx(memory_accesses_per_instruction, memory_accesses_per_instruction) * regr_syy(memory_accesses_per_instruction, memory_accesses_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_accesses_per_instruction' AS column_a, 'cpu_ratio_usage' AS column_b, regr_count(cpu_ratio_usage, memory_accesses_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_ratio_usage, memory_accesses_per_instruction) >= 2 AND regr_sxx(cpu_ratio_usage, memory_accesses_per_instruction) <> 0 AND regr_syy(cpu_ratio_usage, memory_accesses_per_instruction) <> 0 THEN regr_sxy(cpu_ratio_usage, memory_accesses_per_instruction) / sqrt(regr_sxx(cpu_ratio_usage, memory_accesses_per_instruction) * regr_syy(cpu_ratio_usage, memory_accesses_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_accesses_per_instruction' AS column_a, 'memory_ratio_usage' AS column_b, regr_count(memory_ratio_usage, memory_accesses_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_ratio_usage, memory_accesses_per_instruction) >= 2 AND regr_sxx(memory_ratio_usage, memory_accesses_per_instruction) <> 0 AND regr_syy(memory_ratio_usage, memory_accesses_per_instruction) <> 0 THEN regr_sxy(memory_ratio_usage, memory_accesses_per_instruction) / sqrt(regr_sxx(memory_ratio_usage, memory_accesses_per_instruction) * regr_syy(memory_ratio_usage, memory_accesses_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_accesses_per_instruction' AS column_a, 'disk_ratio_usage' AS column_b, regr_count(disk_ratio_usage, memory_accesses_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_ratio_usage, memory_accesses_per_instruction) >= 2 AND regr_sxx(disk_ratio_usage, memory_accesses_per_instruction) <> 0 AND regr_syy(disk_ratio_usage, memory_accesses_per_instruction) <> 0 THEN regr_sxy(disk_ratio_usage, memory_accesses_per_instruction) / sqrt(regr_sxx(disk_ratio_usage, memory_accesses_per_instruction) * regr_syy(disk_ratio_usage, memory_accesses_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_accesses_per_instruction' AS column_a, 'efficiency' AS column_b, regr_count(efficiency, memory_accesses_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency, memory_accesses_per_instruction) >= 2 AND regr_sxx(efficiency, memory_accesses_per_instruction) <> 0 AND regr_syy(efficiency, memory_accesses_per_instruction) <> 0 THEN regr_sxy(efficiency, memory_accesses_per_instruction) / sqrt(regr_sxx(efficiency, memory_accesses_per_instruction) * regr_syy(efficiency, memory_accesses_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_accesses_per_instruction' AS column_a, 'efficiency_next' AS column_b, regr_count(efficiency_next, memory_accesses_per_instruction)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency_next, memory_accesses_per_instruction) >= 2 AND regr_sxx(efficiency_next, memory_accesses_per_instruction) <> 0 AND regr_syy(efficiency_next, memory_accesses_per_instruction) <> 0 THEN regr_sxy(efficiency_next, memory_accesses_per_instruction) / sqrt(regr_sxx(efficiency_next, memory_accesses_per_instruction) * regr_syy(efficiency_next, memory_accesses_per_instruction)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_ratio_usage' AS column_a, 'cpu_rate' AS column_b, regr_count(cpu_rate, cpu_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_rate, cpu_ratio_usage) >= 2 AND regr_sxx(cpu_rate, cpu_ratio_usage) <> 0 AND regr_syy(cpu_rate, cpu_ratio_usage) <> 0 THEN regr_sxy(cpu_rate, cpu_ratio_usage) / sqrt(regr_sxx(cpu_rate, cpu_ratio_usage) * regr_syy(cpu_rate, cpu_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_ratio_usage' AS column_a, 'canonical_memory_usage' AS column_b, regr_count(canonical_memory_usage, cpu_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(canonical_memory_usage, cpu_ratio_usage) >= 2 AND regr_sxx(canonical_memory_usage, cpu_ratio_usage) <> 0 AND regr_syy(canonical_memory_usage, cpu_ratio_usage) <> 0 THEN regr_sxy(canonical_memory_usage, cpu_ratio_usage) / sqrt(regr_sxx(canonical_memory_usage, cpu_ratio_usage) * regr_syy(canonical_memory_usage, cpu_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_ratio_usage' AS column_a, 'assigned_memory_usage' AS column_b, regr_count(assigned_memory_usage, cpu_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(assigned_memory_usage, cpu_ratio_usage) >= 2 AND regr_sxx(assigned_memory_usage, cpu_ratio_usage) <> 0 AND regr_syy(assigned_memory_usage, cpu_ratio_usage) <> 0 THEN regr_sxy(assigned_memory_usage, cpu_ratio_usage) / sqrt(regr_sxx(assigned_memory_usage, cpu_ratio_usage) * regr_syy(assigned_memory_usage, cpu_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_ratio_usage' AS column_a, 'unmapped_page_cache' AS column_b, regr_count(unmapped_page_cache, cpu_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(unmapped_page_cache, cpu_ratio_usage) >= 2 AND regr_sxx(unmapped_page_cache, cpu_ratio_usage) <> 0 AND regr_syy(unmapped_page_cache, cpu_ratio_usage) <> 0 THEN regr_sxy(unmapped_page_cache, cpu_ratio_usage) / sqrt(regr_sxx(unmapped_page_cache, cpu_ratio_usage) * regr_syy(unmapped_page_cache, cpu_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_ratio_usage' AS column_a, 'total_page_cache' AS column_b, regr_count(total_page_cache, cpu_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(total_page_cache, cpu_ratio_usage) >= 2 AND regr_sxx(total_page_cache, cpu_ratio_usage) <> 0 AND regr_syy(total_page_cache, cpu_ratio_usage) <> 0 THEN regr_sxy(total_page_cache, cpu_ratio_usage) / sqrt(regr_sxx(total_page_cache, cpu_ratio_usage) * regr_syy(total_page_cache, cpu_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_ratio_usage' AS column_a, 'maximum_memory_usage' AS column_b, regr_count(maximum_memory_usage, cpu_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_memory_usage, cpu_ratio_usage) >= 2 AND regr_sxx(maximum_memory_usage, cpu_ratio_usage) <> 0 AND regr_syy(maximum_memory_usage, cpu_ratio_usage) <> 0 THEN regr_sxy(maximum_memory_usage, cpu_ratio_usage) / sqrt(regr_sxx(maximum_memory_usage, cpu_ratio_usage) * regr_syy(maximum_memory_usage, cpu_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_ratio_usage' AS column_a, 'disk_io_time' AS column_b, regr_count(disk_io_time, cpu_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_io_time, cpu_ratio_usage) >= 2 AND regr_sxx(disk_io_time, cpu_ratio_usage) <> 0 AND regr_syy(disk_io_time, cpu_ratio_usage) <> 0 THEN regr_sxy(disk_io_time, cpu_ratio_usage) / sqrt(regr_sxx(disk_io_time, cpu_ratio_usage) * regr_syy(disk_io_time, cpu_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_ratio_usage' AS column_a, 'local_disk_space_usage' AS column_b, regr_count(local_disk_space_usage, cpu_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(local_disk_space_usage, cpu_ratio_usage) >= 2 AND regr_sxx(local_disk_space_usage, cpu_ratio_usage) <> 0 AND regr_syy(local_disk_space_usage, cpu_ratio_usage) <> 0 THEN regr_sxy(local_disk_space_usage, cpu_ratio_usage) / sqrt(regr_sxx(local_disk_space_usage, cpu_ratio_usage) * regr_syy(local_disk_space_usage, cpu_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_ratio_usage' AS column_a, 'maximum_cpu_rate' AS column_b, regr_count(maximum_cpu_rate, cpu_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_cpu_rate, cpu_ratio_usage) >= 2 AND regr_sxx(maximum_cpu_rate, cpu_ratio_usage) <> 0 AND regr_syy(maximum_cpu_rate, cpu_ratio_usage) <> 0 THEN regr_sxy(maximum_cpu_rate, cpu_ratio_usage) / sqrt(regr_sxx(maximum_cpu_rate, cpu_ratio_usage) * regr_syy(maximum_cpu_rate, cpu_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_ratio_usage' AS column_a, 'maximum_disk_io_time' AS column_b, regr_count(maximum_disk_io_time, cpu_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_disk_io_time, cpu_ratio_usage) >= 2 AND regr_sxx(maximum_disk_io_time, cpu_ratio_usage) <> 0 AND regr_syy(maximum_disk_io_time, cpu_ratio_usage) <> 0 THEN regr_sxy(maximum_disk_io_time, cpu_ratio_usage) / sqrt(regr_sxx(maximum_disk_io_time, cpu_ratio_usage) * regr_syy(maximum_disk_io_time, cpu_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_ratio_usage' AS column_a, 'cycles_per_instruction' AS column_b, regr_count(cycles_per_instruction, cpu_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(cycles_per_instruction, cpu_ratio_usage) >= 2 AND regr_sxx(cycles_per_instruction, cpu_ratio_usage) <> 0 AND regr_syy(cycles_per_instruction, cpu_ratio_usage) <> 0 THEN regr_sxy(cycles_per_instruction, cpu_ratio_usage) / sqrt(regr_sxx(cycles_per_instruction, cpu_ratio_usage) * regr_syy(cycles_per_instruction, cpu_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_ratio_usage' AS column_a, 'memory_accesses_per_instruction' AS column_b, regr_count(memory_accesses_per_instruction, cpu_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_accesses_per_instruction, cpu_ratio_usage) >= 2 AND regr_sxx(memory_accesses_per_instruction, cpu_ratio_usage) <> 0 AND regr_syy(memory_accesses_per_instruction, cpu_ratio_usage) <> 0 THEN regr_sxy(memory_accesses_per_instruction, cpu_ratio_usage) / sqrt(regr_sxx(memory_accesses_per_instruction, cpu_ratio_usage) * regr_syy(memory_accesses_per_instruction, cpu_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_ratio_usage' AS column_a, 'cpu_ratio_usage' AS column_b, regr_count(cpu_ratio_usage, cpu_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_ratio_usage, cpu_ratio_usage) >= 2 AND regr_sxx(cpu_ratio_usage, cpu_ratio_usage) <> 0 AND regr_syy(cpu_ratio_usage, cpu_ratio_usage) <> 0 THEN regr_sxy(cpu_ratio_usage, cpu_ratio_usage) / sqrt(regr_sxx(cpu_ratio_usage, cpu_ratio_usage) * regr_syy(cpu_ratio_usage, cpu_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_ratio_usage' AS column_a, 'memory_ratio_usage' AS column_b, regr_count(memory_ratio_usage, cpu_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_ratio_usage, cpu_ratio_usage) >= 2 AND regr_sxx(memory_ratio_usage, cpu_ratio_usage) <> 0 AND regr_syy(memory_ratio_usage, cpu_ratio_usage) <> 0 THEN regr_sxy(memory_ratio_usage, cpu_ratio_usage) / sqrt(regr_sxx(memory_ratio_usage, cpu_ratio_usage) * regr_syy(memory_ratio_usage, cpu_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_ratio_usage' AS column_a, 'disk_ratio_usage' AS column_b, regr_count(disk_ratio_usage, cpu_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_ratio_usage, cpu_ratio_usage) >= 2 AND regr_sxx(disk_ratio_usage, cpu_ratio_usage) <> 0 AND regr_syy(disk_ratio_usage, cpu_ratio_usage) <> 0 THEN regr_sxy(disk_ratio_usage, cpu_ratio_usage) / sqrt(regr_sxx(disk_ratio_usage, cpu_ratio_usage) * regr_syy(disk_ratio_usage, cpu_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_ratio_usage' AS column_a, 'efficiency' AS column_b, regr_count(efficiency, cpu_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency, cpu_ratio_usage) >= 2 AND regr_sxx(efficiency, cpu_ratio_usage) <> 0 AND regr_syy(efficiency, cpu_ratio_usage) <> 0 THEN regr_sxy(efficiency, cpu_ratio_usage) / sqrt(regr_sxx(efficiency, cpu_ratio_usage) * regr_syy(efficiency, cpu_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'cpu_ratio_usage' AS column_a, 'efficiency_next' AS column_b, regr_count(efficiency_next, cpu_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency_next, cpu_ratio_usage) >= 2 AND regr_sxx(efficiency_next, cpu_ratio_usage) <> 0 AND regr_syy(efficiency_next, cpu_ratio_usage) <> 0 THEN regr_sxy(efficiency_next, cpu_ratio_usage) / sqrt(regr_sxx(efficiency_next, cpu_ratio_usage) * regr_syy(efficiency_next, cpu_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_ratio_usage' AS column_a, 'cpu_rate' AS column_b, regr_count(cpu_rate, memory_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_rate, memory_ratio_usage) >= 2 AND regr_sxx(cpu_rate, memory_ratio_usage) <> 0 AND regr_syy(cpu_rate, memory_ratio_usage) <> 0 THEN regr_sxy(cpu_rate, memory_ratio_usage) / sqrt(regr_sxx(cpu_rate, memory_ratio_usage) * regr_syy(cpu_rate, memory_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_ratio_usage' AS column_a, 'canonical_memory_usage' AS column_b, regr_count(canonical_memory_usage, memory_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(canonical_memory_usage, memory_ratio_usage) >= 2 AND regr_sxx(canonical_memory_usage, memory_ratio_usage) <> 0 AND regr_syy(canonical_memory_usage, memory_ratio_usage) <> 0 THEN regr_sxy(canonical_memory_usage, memory_ratio_usage) / sqrt(regr_sxx(canonical_memory_usage, memory_ratio_usage) * regr_syy(canonical_memory_usage, memory_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_ratio_usage' AS column_a, 'assigned_memory_usage' AS column_b, regr_count(assigned_memory_usage, memory_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(assigned_memory_usage, memory_ratio_usage) >= 2 AND regr_sxx(assigned_memory_usage, memory_ratio_usage) <> 0 AND regr_syy(assigned_memory_usage, memory_ratio_usage) <> 0 THEN regr_sxy(assigned_memory_usage, memory_ratio_usage) / sqrt(regr_sxx(assigned_memory_usage, memory_ratio_usage) * regr_syy(assigned_memory_usage, memory_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_ratio_usage' AS column_a, 'unmapped_page_cache' AS column_b, regr_count(unmapped_page_cache, memory_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(unmapped_page_cache, memory_ratio_usage) >= 2 AND regr_sxx(unmapped_page_cache, memory_ratio_usage) <> 0 AND regr_syy(unmapped_page_cache, memory_ratio_usage) <> 0 THEN regr_sxy(unmapped_page_cache, memory_ratio_usage) / sqrt(regr_sxx(unmapped_page_cache, memory_ratio_usage) * regr_syy(unmapped_page_cache, memory_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_ratio_usage' AS column_a, 'total_page_cache' AS column_b, regr_count(total_page_cache, memory_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(total_page_cache, memory_ratio_usage) >= 2 AND regr_sxx(total_page_cache, memory_ratio_usage) <> 0 AND regr_syy(total_page_cache, memory_ratio_usage) <> 0 THEN regr_sxy(total_page_cache, memory_ratio_usage) / sqrt(regr_sxx(total_page_cache, memory_ratio_usage) * regr_syy(total_page_cache, memory_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_ratio_usage' AS column_a, 'maximum_memory_usage' AS column_b, regr_count(maximum_memory_usage, memory_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_memory_usage, memory_ratio_usage) >= 2 AND regr_sxx(maximum_memory_usage, memory_ratio_usage) <> 0 AND regr_syy(maximum_memory_usage, memory_ratio_usage) <> 0 THEN regr_sxy(maximum_memory_usage, memory_ratio_usage) / sqrt(regr_sxx(maximum_memory_usage, memory_ratio_usage) * regr_syy(maximum_memory_usage, memory_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_ratio_usage' AS column_a, 'disk_io_time' AS column_b, regr_count(disk_io_time, memory_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_io_time, memory_ratio_usage) >= 2 AND regr_sxx(disk_io_time, memory_ratio_usage) <> 0 AND regr_syy(disk_io_time, memory_ratio_usage) <> 0 THEN regr_sxy(disk_io_time, memory_ratio_usage) / sqrt(regr_sxx(disk_io_time, memory_ratio_usage) * regr_syy(disk_io_time, memory_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_ratio_usage' AS column_a, 'local_disk_space_usage' AS column_b, regr_count(local_disk_space_usage, memory_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(local_disk_space_usage, memory_ratio_usage) >= 2 AND regr_sxx(local_disk_space_usage, memory_ratio_usage) <> 0 AND regr_syy(local_disk_space_usage, memory_ratio_usage) <> 0 THEN regr_sxy(local_disk_space_usage, memory_ratio_usage) / sqrt(regr_sxx(local_disk_space_usage, memory_ratio_usage) * regr_syy(local_disk_space_usage, memory_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_ratio_usage' AS column_a, 'maximum_cpu_rate' AS column_b, regr_count(maximum_cpu_rate, memory_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_cpu_rate, memory_ratio_usage) >= 2 AND regr_sxx(maximum_cpu_rate, memory_ratio_usage) <> 0 AND regr_syy(maximum_cpu_rate, memory_ratio_usage) <> 0 THEN regr_sxy(maximum_cpu_rate, memory_ratio_usage) / sqrt(regr_sxx(maximum_cpu_rate, memory_ratio_usage) * regr_syy(maximum_cpu_rate, memory_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_ratio_usage' AS column_a, 'maximum_disk_io_time' AS column_b, regr_count(maximum_disk_io_time, memory_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_disk_io_time, memory_ratio_usage) >= 2 AND regr_sxx(maximum_disk_io_time, memory_ratio_usage) <> 0 AND regr_syy(maximum_disk_io_time, memory_ratio_usage) <> 0 THEN regr_sxy(maximum_disk_io_time, memory_ratio_usage) / sqrt(regr_sxx(maximum_disk_io_time, memory_ratio_usage) * regr_syy(maximum_disk_io_time, memory_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_ratio_usage' AS column_a, 'cycles_per_instruction' AS column_b, regr_count(cycles_per_instruction, memory_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(cycles_per_instruction, memory_ratio_usage) >= 2 AND regr_sxx(cycles_per_instruction, memory_ratio_usage) <> 0 AND regr_syy(cycles_per_instruction, memory_ratio_usage) <> 0 THEN regr_sxy(cycles_per_instruction, memory_ratio_usage) / sqrt(regr_sxx(cycles_per_instruction, memory_ratio_usage) * regr_syy(cycles_per_instruction, memory_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_ratio_usage' AS column_a, 'memory_accesses_per_instruction' AS column_b, regr_count(memory_accesses_per_instruction, memory_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_accesses_per_instruction, memory_ratio_usage) >= 2 AND regr_sxx(memory_accesses_per_instruction, memory_ratio_usage) <> 0 AND regr_syy(memory_accesses_per_instruction, memory_ratio_usage) <> 0 THEN regr_sxy(memory_accesses_per_instruction, memory_ratio_usage) / sqrt(regr_sxx(memory_accesses_per_instruction, memory_ratio_usage) * regr_syy(memory_accesses_per_instruction, memory_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_ratio_usage' AS column_a, 'cpu_ratio_usage' AS column_b, regr_count(cpu_ratio_usage, memory_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_ratio_usage, memory_ratio_usage) >= 2 AND regr_sxx(cpu_ratio_usage, memory_ratio_usage) <> 0 AND regr_syy(cpu_ratio_usage, memory_ratio_usage) <> 0 THEN regr_sxy(cpu_ratio_usage, memory_ratio_usage) / sqrt(regr_sxx(cpu_ratio_usage, memory_ratio_usage) * regr_syy(cpu_ratio_usage, memory_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_ratio_usage' AS column_a, 'memory_ratio_usage' AS column_b, regr_count(memory_ratio_usage, memory_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_ratio_usage, memory_ratio_usage) >= 2 AND regr_sxx(memory_ratio_usage, memory_ratio_usage) <> 0 AND regr_syy(memory_ratio_usage, memory_ratio_usage) <> 0 THEN regr_sxy(memory_ratio_usage, memory_ratio_usage) / sqrt(regr_sxx(memory_ratio_usage, memory_ratio_usage) * regr_syy(memory_ratio_usage, memory_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_ratio_usage' AS column_a, 'disk_ratio_usage' AS column_b, regr_count(disk_ratio_usage, memory_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_ratio_usage, memory_ratio_usage) >= 2 AND regr_sxx(disk_ratio_usage, memory_ratio_usage) <> 0 AND regr_syy(disk_ratio_usage, memory_ratio_usage) <> 0 THEN regr_sxy(disk_ratio_usage, memory_ratio_usage) / sqrt(regr_sxx(disk_ratio_usage, memory_ratio_usage) * regr_syy(disk_ratio_usage, memory_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_ratio_usage' AS column_a, 'efficiency' AS column_b, regr_count(efficiency, memory_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency, memory_ratio_usage) >= 2 AND regr_sxx(efficiency, memory_ratio_usage) <> 0 AND regr_syy(efficiency, memory_ratio_usage) <> 0 THEN regr_sxy(efficiency, memory_ratio_usage) / sqrt(regr_sxx(efficiency, memory_ratio_usage) * regr_syy(efficiency, memory_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'memory_ratio_usage' AS column_a, 'efficiency_next' AS column_b, regr_count(efficiency_next, memory_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency_next, memory_ratio_usage) >= 2 AND regr_sxx(efficiency_next, memory_ratio_usage) <> 0 AND regr_syy(efficiency_next, memory_ratio_usage) <> 0 THEN regr_sxy(efficiency_next, memory_ratio_usage) / sqrt(regr_sxx(efficiency_next, memory_ratio_usage) * regr_syy(efficiency_next, memory_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_ratio_usage' AS column_a, 'cpu_rate' AS column_b, regr_count(cpu_rate, disk_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_rate, disk_ratio_usage) >= 2 AND regr_sxx(cpu_rate, disk_ratio_usage) <> 0 AND regr_syy(cpu_rate, disk_ratio_usage) <> 0 THEN regr_sxy(cpu_rate, disk_ratio_usage) / sqrt(regr_sxx(cpu_rate, disk_ratio_usage) * regr_syy(cpu_rate, disk_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_ratio_usage' AS column_a, 'canonical_memory_usage' AS column_b, regr_count(canonical_memory_usage, disk_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(canonical_memory_usage, disk_ratio_usage) >= 2 AND regr_sxx(canonical_memory_usage, disk_ratio_usage) <> 0 AND regr_syy(canonical_memory_usage, disk_ratio_usage) <> 0 THEN regr_sxy(canonical_memory_usage, disk_ratio_usage) / sqrt(regr_sxx(canonical_memory_usage, disk_ratio_usage) * regr_syy(canonical_memory_usage, disk_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_ratio_usage' AS column_a, 'assigned_memory_usage' AS column_b, regr_count(assigned_memory_usage, disk_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(assigned_memory_usage, disk_ratio_usage) >= 2 AND regr_sxx(assigned_memory_usage, disk_ratio_usage) <> 0 AND regr_syy(assigned_memory_usage, disk_ratio_usage) <> 0 THEN regr_sxy(assigned_memory_usage, disk_ratio_usage) / sqrt(regr_sxx(assigned_memory_usage, disk_ratio_usage) * regr_syy(assigned_memory_usage, disk_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_ratio_usage' AS column_a, 'unmapped_page_cache' AS column_b, regr_count(unmapped_page_cache, disk_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(unmapped_page_cache, disk_ratio_usage) >= 2 AND regr_sxx(unmapped_page_cache, disk_ratio_usage) <> 0 AND regr_syy(unmapped_page_cache, disk_ratio_usage) <> 0 THEN regr_sxy(unmapped_page_cache, disk_ratio_usage) / sqrt(regr_sxx(unmapped_page_cache, disk_ratio_usage) * regr_syy(unmapped_page_cache, disk_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_ratio_usage' AS column_a, 'total_page_cache' AS column_b, regr_count(total_page_cache, disk_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(total_page_cache, disk_ratio_usage) >= 2 AND regr_sxx(total_page_cache, disk_ratio_usage) <> 0 AND regr_syy(total_page_cache, disk_ratio_usage) <> 0 THEN regr_sxy(total_page_cache, disk_ratio_usage) / sqrt(regr_sxx(total_page_cache, disk_ratio_usage) * regr_syy(total_page_cache, disk_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_ratio_usage' AS column_a, 'maximum_memory_usage' AS column_b, regr_count(maximum_memory_usage, disk_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_memory_usage, disk_ratio_usage) >= 2 AND regr_sxx(maximum_memory_usage, disk_ratio_usage) <> 0 AND regr_syy(maximum_memory_usage, disk_ratio_usage) <> 0 THEN regr_sxy(maximum_memory_usage, disk_ratio_usage) / sqrt(regr_sxx(maximum_memory_usage, disk_ratio_usage) * regr_syy(maximum_memory_usage, disk_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_ratio_usage' AS column_a, 'disk_io_time' AS column_b, regr_count(disk_io_time, disk_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_io_time, disk_ratio_usage) >= 2 AND regr_sxx(disk_io_time, disk_ratio_usage) <> 0 AND regr_syy(disk_io_time, disk_ratio_usage) <> 0 THEN regr_sxy(disk_io_time, disk_ratio_usage) / sqrt(regr_sxx(disk_io_time, disk_ratio_usage) * regr_syy(disk_io_time, disk_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_ratio_usage' AS column_a, 'local_disk_space_usage' AS column_b, regr_count(local_disk_space_usage, disk_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(local_disk_space_usage, disk_ratio_usage) >= 2 AND regr_sxx(local_disk_space_usage, disk_ratio_usage) <> 0 AND regr_syy(local_disk_space_usage, disk_ratio_usage) <> 0 THEN regr_sxy(local_disk_space_usage, disk_ratio_usage) / sqrt(regr_sxx(local_disk_space_usage, disk_ratio_usage) * regr_syy(local_disk_space_usage, disk_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_ratio_usage' AS column_a, 'maximum_cpu_rate' AS column_b, regr_count(maximum_cpu_rate, disk_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_cpu_rate, disk_ratio_usage) >= 2 AND regr_sxx(maximum_cpu_rate, disk_ratio_usage) <> 0 AND regr_syy(maximum_cpu_rate, disk_ratio_usage) <> 0 THEN regr_sxy(maximum_cpu_rate, disk_ratio_usage) / sqrt(regr_sxx(maximum_cpu_rate, disk_ratio_usage) * regr_syy(maximum_cpu_rate, disk_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_ratio_usage' AS column_a, 'maximum_disk_io_time' AS column_b, regr_count(maximum_disk_io_time, disk_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_disk_io_time, disk_ratio_usage) >= 2 AND regr_sxx(maximum_disk_io_time, disk_ratio_usage) <> 0 AND regr_syy(maximum_disk_io_time, disk_ratio_usage) <> 0 THEN regr_sxy(maximum_disk_io_time, disk_ratio_usage) / sqrt(regr_sxx(maximum_disk_io_time, disk_ratio_usage) * regr_syy(maximum_disk_io_time, disk_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_ratio_usage' AS column_a, 'cycles_per_instruction' AS column_b, regr_count(cycles_per_instruction, disk_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(cycles_per_instruction, disk_ratio_usage) >= 2 AND regr_sxx(cycles_per_instruction, disk_ratio_usage) <> 0 AND regr_syy(cycles_per_instruction, disk_ratio_usage) <> 0 THEN regr_sxy(cycles_per_instruction, disk_ratio_usage) / sqrt(regr_sxx(cycles_per_instruction, disk_ratio_usage) * regr_syy(cycles_per_instruction, disk_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_ratio_usage' AS column_a, 'memory_accesses_per_instruction' AS column_b, regr_count(memory_accesses_per_instruction, disk_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_accesses_per_instruction, disk_ratio_usage) >= 2 AND regr_sxx(memory_accesses_per_instruction, disk_ratio_usage) <> 0 AND regr_syy(memory_accesses_per_instruction, disk_ratio_usage) <> 0 THEN regr_sxy(memory_accesses_per_instruction, disk_ratio_usage) / sqrt(regr_sxx(memory_accesses_per_instruction, disk_ratio_usage) * regr_syy(memory_accesses_per_instruction, disk_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_ratio_usage' AS column_a, 'cpu_ratio_usage' AS column_b, regr_count(cpu_ratio_usage, disk_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_ratio_usage, disk_ratio_usage) >= 2 AND regr_sxx(cpu_ratio_usage, disk_ratio_usage) <> 0 AND regr_syy(cpu_ratio_usage, disk_ratio_usage) <> 0 THEN regr_sxy(cpu_ratio_usage, disk_ratio_usage) / sqrt(regr_sxx(cpu_ratio_usage, disk_ratio_usage) * regr_syy(cpu_ratio_usage, disk_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_ratio_usage' AS column_a, 'memory_ratio_usage' AS column_b, regr_count(memory_ratio_usage, disk_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_ratio_usage, disk_ratio_usage) >= 2 AND regr_sxx(memory_ratio_usage, disk_ratio_usage) <> 0 AND regr_syy(memory_ratio_usage, disk_ratio_usage) <> 0 THEN regr_sxy(memory_ratio_usage, disk_ratio_usage) / sqrt(regr_sxx(memory_ratio_usage, disk_ratio_usage) * regr_syy(memory_ratio_usage, disk_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_ratio_usage' AS column_a, 'disk_ratio_usage' AS column_b, regr_count(disk_ratio_usage, disk_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_ratio_usage, disk_ratio_usage) >= 2 AND regr_sxx(disk_ratio_usage, disk_ratio_usage) <> 0 AND regr_syy(disk_ratio_usage, disk_ratio_usage) <> 0 THEN regr_sxy(disk_ratio_usage, disk_ratio_usage) / sqrt(regr_sxx(disk_ratio_usage, disk_ratio_usage) * regr_syy(disk_ratio_usage, disk_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_ratio_usage' AS column_a, 'efficiency' AS column_b, regr_count(efficiency, disk_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency, disk_ratio_usage) >= 2 AND regr_sxx(efficiency, disk_ratio_usage) <> 0 AND regr_syy(efficiency, disk_ratio_usage) <> 0 THEN regr_sxy(efficiency, disk_ratio_usage) / sqrt(regr_sxx(efficiency, disk_ratio_usage) * regr_syy(efficiency, disk_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'disk_ratio_usage' AS column_a, 'efficiency_next' AS column_b, regr_count(efficiency_next, disk_ratio_usage)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency_next, disk_ratio_usage) >= 2 AND regr_sxx(efficiency_next, disk_ratio_usage) <> 0 AND regr_syy(efficiency_next, disk_ratio_usage) <> 0 THEN regr_sxy(efficiency_next, disk_ratio_usage) / sqrt(regr_sxx(efficiency_next, disk_ratio_usage) * regr_syy(efficiency_next, disk_ratio_usage)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency' AS column_a, 'cpu_rate' AS column_b, regr_count(cpu_rate, efficiency)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_rate, efficiency) >= 2 AND regr_sxx(cpu_rate, efficiency) <> 0 AND regr_syy(cpu_rate, efficiency) <> 0 THEN regr_sxy(cpu_rate, efficiency) / sqrt(regr_sxx(cpu_rate, efficiency) * regr_syy(cpu_rate, efficiency)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency' AS column_a, 'canonical_memory_usage' AS column_b, regr_count(canonical_memory_usage, efficiency)::BIGINT AS n_pairs, CASE WHEN regr_count(canonical_memory_usage, efficiency) >= 2 AND regr_sxx(canonical_memory_usage, efficiency) <> 0 AND regr_syy(canonical_memory_usage, efficiency) <> 0 THEN regr_sxy(canonical_memory_usage, efficiency) / sqrt(regr_sxx(canonical_memory_usage, efficiency) * regr_syy(canonical_memory_usage, efficiency)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency' AS column_a, 'assigned_memory_usage' AS column_b, regr_count(assigned_memory_usage, efficiency)::BIGINT AS n_pairs, CASE WHEN regr_count(assigned_memory_usage, efficiency) >= 2 AND regr_sxx(assigned_memory_usage, efficiency) <> 0 AND regr_syy(assigned_memory_usage, efficiency) <> 0 THEN regr_sxy(assigned_memory_usage, efficiency) / sqrt(regr_sxx(assigned_memory_usage, efficiency) * regr_syy(assigned_memory_usage, efficiency)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency' AS column_a, 'unmapped_page_cache' AS column_b, regr_count(unmapped_page_cache, efficiency)::BIGINT AS n_pairs, CASE WHEN regr_count(unmapped_page_cache, efficiency) >= 2 AND regr_sxx(unmapped_page_cache, efficiency) <> 0 AND regr_syy(unmapped_page_cache, efficiency) <> 0 THEN regr_sxy(unmapped_page_cache, efficiency) / sqrt(regr_sxx(unmapped_page_cache, efficiency) * regr_syy(unmapped_page_cache, efficiency)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency' AS column_a, 'total_page_cache' AS column_b, regr_count(total_page_cache, efficiency)::BIGINT AS n_pairs, CASE WHEN regr_count(total_page_cache, efficiency) >= 2 AND regr_sxx(total_page_cache, efficiency) <> 0 AND regr_syy(total_page_cache, efficiency) <> 0 THEN regr_sxy(total_page_cache, efficiency) / sqrt(regr_sxx(total_page_cache, efficiency) * regr_syy(total_page_cache, efficiency)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency' AS column_a, 'maximum_memory_usage' AS column_b, regr_count(maximum_memory_usage, efficiency)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_memory_usage, efficiency) >= 2 AND regr_sxx(maximum_memory_usage, efficiency) <> 0 AND regr_syy(maximum_memory_usage, efficiency) <> 0 THEN regr_sxy(maximum_memory_usage, efficiency) / sqrt(regr_sxx(maximum_memory_usage, efficiency) * regr_syy(maximum_memory_usage, efficiency)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency' AS column_a, 'disk_io_time' AS column_b, regr_count(disk_io_time, efficiency)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_io_time, efficiency) >= 2 AND regr_sxx(disk_io_time, efficiency) <> 0 AND regr_syy(disk_io_time, efficiency) <> 0 THEN regr_sxy(disk_io_time, efficiency) / sqrt(regr_sxx(disk_io_time, efficiency) * regr_syy(disk_io_time, efficiency)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency' AS column_a, 'local_disk_space_usage' AS column_b, regr_count(local_disk_space_usage, efficiency)::BIGINT AS n_pairs, CASE WHEN regr_count(local_disk_space_usage, efficiency) >= 2 AND regr_sxx(local_disk_space_usage, efficiency) <> 0 AND regr_syy(local_disk_space_usage, efficiency) <> 0 THEN regr_sxy(local_disk_space_usage, efficiency) / sqrt(regr_sxx(local_disk_space_usage, efficiency) * regr_syy(local_disk_space_usage, efficiency)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency' AS column_a, 'maximum_cpu_rate' AS column_b, regr_count(maximum_cpu_rate, efficiency)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_cpu_rate, efficiency) >= 2 AND regr_sxx(maximum_cpu_rate, efficiency) <> 0 AND regr_syy(maximum_cpu_rate, efficiency) <> 0 THEN regr_sxy(maximum_cpu_rate, efficiency) / sqrt(regr_sxx(maximum_cpu_rate, efficiency) * regr_syy(maximum_cpu_rate, efficiency)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency' AS column_a, 'maximum_disk_io_time' AS column_b, regr_count(maximum_disk_io_time, efficiency)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_disk_io_time, efficiency) >= 2 AND regr_sxx(maximum_disk_io_time, efficiency) <> 0 AND regr_syy(maximum_disk_io_time, efficiency) <> 0 THEN regr_sxy(maximum_disk_io_time, efficiency) / sqrt(regr_sxx(maximum_disk_io_time, efficiency) * regr_syy(maximum_disk_io_time, efficiency)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency' AS column_a, 'cycles_per_instruction' AS column_b, regr_count(cycles_per_instruction, efficiency)::BIGINT AS n_pairs, CASE WHEN regr_count(cycles_per_instruction, efficiency) >= 2 AND regr_sxx(cycles_per_instruction, efficiency) <> 0 AND regr_syy(cycles_per_instruction, efficiency) <> 0 THEN regr_sxy(cycles_per_instruction, efficiency) / sqrt(regr_sxx(cycles_per_instruction, efficiency) * regr_syy(cycles_per_instruction, efficiency)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency' AS column_a, 'memory_accesses_per_instruction' AS column_b, regr_count(memory_accesses_per_instruction, efficiency)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_accesses_per_instruction, efficiency) >= 2 AND regr_sxx(memory_accesses_per_instruction, efficiency) <> 0 AND regr_syy(memory_accesses_per_instruction, efficiency) <> 0 THEN regr_sxy(memory_accesses_per_instruction, efficiency) / sqrt(regr_sxx(memory_accesses_per_instruction, efficiency) * regr_syy(memory_accesses_per_instruction, efficiency)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency' AS column_a, 'cpu_ratio_usage' AS column_b, regr_count(cpu_ratio_usage, efficiency)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_ratio_usage, efficiency) >= 2 AND regr_sxx(cpu_ratio_usage, efficiency) <> 0 AND regr_syy(cpu_ratio_usage, efficiency) <> 0 THEN regr_sxy(cpu_ratio_usage, efficiency) / sqrt(regr_sxx(cpu_ratio_usage, efficiency) * regr_syy(cpu_ratio_usage, efficiency)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency' AS column_a, 'memory_ratio_usage' AS column_b, regr_count(memory_ratio_usage, efficiency)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_ratio_usage, efficiency) >= 2 AND regr_sxx(memory_ratio_usage, efficiency) <> 0 AND regr_syy(memory_ratio_usage, efficiency) <> 0 THEN regr_sxy(memory_ratio_usage, efficiency) / sqrt(regr_sxx(memory_ratio_usage, efficiency) * regr_syy(memory_ratio_usage, efficiency)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency' AS column_a, 'disk_ratio_usage' AS column_b, regr_count(disk_ratio_usage, efficiency)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_ratio_usage, efficiency) >= 2 AND regr_sxx(disk_ratio_usage, efficiency) <> 0 AND regr_syy(disk_ratio_usage, efficiency) <> 0 THEN regr_sxy(disk_ratio_usage, efficiency) / sqrt(regr_sxx(disk_ratio_usage, efficiency) * regr_syy(disk_ratio_usage, efficiency)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency' AS column_a, 'efficiency' AS column_b, regr_count(efficiency, efficiency)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency, efficiency) >= 2 AND regr_sxx(efficiency, efficiency) <> 0 AND regr_syy(efficiency, efficiency) <> 0 THEN regr_sxy(efficiency, efficiency) / sqrt(regr_sxx(efficiency, efficiency) * regr_syy(efficiency, efficiency)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency' AS column_a, 'efficiency_next' AS column_b, regr_count(efficiency_next, efficiency)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency_next, efficiency) >= 2 AND regr_sxx(efficiency_next, efficiency) <> 0 AND regr_syy(efficiency_next, efficiency) <> 0 THEN regr_sxy(efficiency_next, efficiency) / sqrt(regr_sxx(efficiency_next, efficiency) * regr_syy(efficiency_next, efficiency)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency_next' AS column_a, 'cpu_rate' AS column_b, regr_count(cpu_rate, efficiency_next)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_rate, efficiency_next) >= 2 AND regr_sxx(cpu_rate, efficiency_next) <> 0 AND regr_syy(cpu_rate, efficiency_next) <> 0 THEN regr_sxy(cpu_rate, efficiency_next) / sqrt(regr_sxx(cpu_rate, efficiency_next) * regr_syy(cpu_rate, efficiency_next)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency_next' AS column_a, 'canonical_memory_usage' AS column_b, regr_count(canonical_memory_usage, efficiency_next)::BIGINT AS n_pairs, CASE WHEN regr_count(canonical_memory_usage, efficiency_next) >= 2 AND regr_sxx(canonical_memory_usage, efficiency_next) <> 0 AND regr_syy(canonical_memory_usage, efficiency_next) <> 0 THEN regr_sxy(canonical_memory_usage, efficiency_next) / sqrt(regr_sxx(canonical_memory_usage, efficiency_next) * regr_syy(canonical_memory_usage, efficiency_next)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency_next' AS column_a, 'assigned_memory_usage' AS column_b, regr_count(assigned_memory_usage, efficiency_next)::BIGINT AS n_pairs, CASE WHEN regr_count(assigned_memory_usage, efficiency_next) >= 2 AND regr_sxx(assigned_memory_usage, efficiency_next) <> 0 AND regr_syy(assigned_memory_usage, efficiency_next) <> 0 THEN regr_sxy(assigned_memory_usage, efficiency_next) / sqrt(regr_sxx(assigned_memory_usage, efficiency_next) * regr_syy(assigned_memory_usage, efficiency_next)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency_next' AS column_a, 'unmapped_page_cache' AS column_b, regr_count(unmapped_page_cache, efficiency_next)::BIGINT AS n_pairs, CASE WHEN regr_count(unmapped_page_cache, efficiency_next) >= 2 AND regr_sxx(unmapped_page_cache, efficiency_next) <> 0 AND regr_syy(unmapped_page_cache, efficiency_next) <> 0 THEN regr_sxy(unmapped_page_cache, efficiency_next) / sqrt(regr_sxx(unmapped_page_cache, efficiency_next) * regr_syy(unmapped_page_cache, efficiency_next)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency_next' AS column_a, 'total_page_cache' AS column_b, regr_count(total_page_cache, efficiency_next)::BIGINT AS n_pairs, CASE WHEN regr_count(total_page_cache, efficiency_next) >= 2 AND regr_sxx(total_page_cache, efficiency_next) <> 0 AND regr_syy(total_page_cache, efficiency_next) <> 0 THEN regr_sxy(total_page_cache, efficiency_next) / sqrt(regr_sxx(total_page_cache, efficiency_next) * regr_syy(total_page_cache, efficiency_next)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency_next' AS column_a, 'maximum_memory_usage' AS column_b, regr_count(maximum_memory_usage, efficiency_next)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_memory_usage, efficiency_next) >= 2 AND regr_sxx(maximum_memory_usage, efficiency_next) <> 0 AND regr_syy(maximum_memory_usage, efficiency_next) <> 0 THEN regr_sxy(maximum_memory_usage, efficiency_next) / sqrt(regr_sxx(maximum_memory_usage, efficiency_next) * regr_syy(maximum_memory_usage, efficiency_next)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency_next' AS column_a, 'disk_io_time' AS column_b, regr_count(disk_io_time, efficiency_next)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_io_time, efficiency_next) >= 2 AND regr_sxx(disk_io_time, efficiency_next) <> 0 AND regr_syy(disk_io_time, efficiency_next) <> 0 THEN regr_sxy(disk_io_time, efficiency_next) / sqrt(regr_sxx(disk_io_time, efficiency_next) * regr_syy(disk_io_time, efficiency_next)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency_next' AS column_a, 'local_disk_space_usage' AS column_b, regr_count(local_disk_space_usage, efficiency_next)::BIGINT AS n_pairs, CASE WHEN regr_count(local_disk_space_usage, efficiency_next) >= 2 AND regr_sxx(local_disk_space_usage, efficiency_next) <> 0 AND regr_syy(local_disk_space_usage, efficiency_next) <> 0 THEN regr_sxy(local_disk_space_usage, efficiency_next) / sqrt(regr_sxx(local_disk_space_usage, efficiency_next) * regr_syy(local_disk_space_usage, efficiency_next)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency_next' AS column_a, 'maximum_cpu_rate' AS column_b, regr_count(maximum_cpu_rate, efficiency_next)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_cpu_rate, efficiency_next) >= 2 AND regr_sxx(maximum_cpu_rate, efficiency_next) <> 0 AND regr_syy(maximum_cpu_rate, efficiency_next) <> 0 THEN regr_sxy(maximum_cpu_rate, efficiency_next) / sqrt(regr_sxx(maximum_cpu_rate, efficiency_next) * regr_syy(maximum_cpu_rate, efficiency_next)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency_next' AS column_a, 'maximum_disk_io_time' AS column_b, regr_count(maximum_disk_io_time, efficiency_next)::BIGINT AS n_pairs, CASE WHEN regr_count(maximum_disk_io_time, efficiency_next) >= 2 AND regr_sxx(maximum_disk_io_time, efficiency_next) <> 0 AND regr_syy(maximum_disk_io_time, efficiency_next) <> 0 THEN regr_sxy(maximum_disk_io_time, efficiency_next) / sqrt(regr_sxx(maximum_disk_io_time, efficiency_next) * regr_syy(maximum_disk_io_time, efficiency_next)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency_next' AS column_a, 'cycles_per_instruction' AS column_b, regr_count(cycles_per_instruction, efficiency_next)::BIGINT AS n_pairs, CASE WHEN regr_count(cycles_per_instruction, efficiency_next) >= 2 AND regr_sxx(cycles_per_instruction, efficiency_next) <> 0 AND regr_syy(cycles_per_instruction, efficiency_next) <> 0 THEN regr_sxy(cycles_per_instruction, efficiency_next) / sqrt(regr_sxx(cycles_per_instruction, efficiency_next) * regr_syy(cycles_per_instruction, efficiency_next)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency_next' AS column_a, 'memory_accesses_per_instruction' AS column_b, regr_count(memory_accesses_per_instruction, efficiency_next)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_accesses_per_instruction, efficiency_next) >= 2 AND regr_sxx(memory_accesses_per_instruction, efficiency_next) <> 0 AND regr_syy(memory_accesses_per_instruction, efficiency_next) <> 0 THEN regr_sxy(memory_accesses_per_instruction, efficiency_next) / sqrt(regr_sxx(memory_accesses_per_instruction, efficiency_next) * regr_syy(memory_accesses_per_instruction, efficiency_next)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency_next' AS column_a, 'cpu_ratio_usage' AS column_b, regr_count(cpu_ratio_usage, efficiency_next)::BIGINT AS n_pairs, CASE WHEN regr_count(cpu_ratio_usage, efficiency_next) >= 2 AND regr_sxx(cpu_ratio_usage, efficiency_next) <> 0 AND regr_syy(cpu_ratio_usage, efficiency_next) <> 0 THEN regr_sxy(cpu_ratio_usage, efficiency_next) / sqrt(regr_sxx(cpu_ratio_usage, efficiency_next) * regr_syy(cpu_ratio_usage, efficiency_next)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency_next' AS column_a, 'memory_ratio_usage' AS column_b, regr_count(memory_ratio_usage, efficiency_next)::BIGINT AS n_pairs, CASE WHEN regr_count(memory_ratio_usage, efficiency_next) >= 2 AND regr_sxx(memory_ratio_usage, efficiency_next) <> 0 AND regr_syy(memory_ratio_usage, efficiency_next) <> 0 THEN regr_sxy(memory_ratio_usage, efficiency_next) / sqrt(regr_sxx(memory_ratio_usage, efficiency_next) * regr_syy(memory_ratio_usage, efficiency_next)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency_next' AS column_a, 'disk_ratio_usage' AS column_b, regr_count(disk_ratio_usage, efficiency_next)::BIGINT AS n_pairs, CASE WHEN regr_count(disk_ratio_usage, efficiency_next) >= 2 AND regr_sxx(disk_ratio_usage, efficiency_next) <> 0 AND regr_syy(disk_ratio_usage, efficiency_next) <> 0 THEN regr_sxy(disk_ratio_usage, efficiency_next) / sqrt(regr_sxx(disk_ratio_usage, efficiency_next) * regr_syy(disk_ratio_usage, efficiency_next)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency_next' AS column_a, 'efficiency' AS column_b, regr_count(efficiency, efficiency_next)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency, efficiency_next) >= 2 AND regr_sxx(efficiency, efficiency_next) <> 0 AND regr_syy(efficiency, efficiency_next) <> 0 THEN regr_sxy(efficiency, efficiency_next) / sqrt(regr_sxx(efficiency, efficiency_next) * regr_syy(efficiency, efficiency_next)) END AS correlation FROM base GROUP BY job_id
UNION ALL
SELECT job_id, 'efficiency_next' AS column_a, 'efficiency_next' AS column_b, regr_count(efficiency_next, efficiency_next)::BIGINT AS n_pairs, CASE WHEN regr_count(efficiency_next, efficiency_next) >= 2 AND regr_sxx(efficiency_next, efficiency_next) <> 0 AND regr_syy(efficiency_next, efficiency_next) <> 0 THEN regr_sxy(efficiency_next, efficiency_next) / sqrt(regr_sxx(efficiency_next, efficiency_next) * regr_syy(efficiency_next, efficiency_next)) END AS correlation FROM base GROUP BY job_id
