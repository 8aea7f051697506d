{{_full_scaled}},
shifted AS (
    SELECT job_id, end_time, efficiency, (row_number() OVER s - 1) AS step,
        lag(cpu_rate, 12) OVER s AS cpu_rate_lag12,
        lag(canonical_memory_usage, 12) OVER s AS canonical_memory_usage_lag12,
        lag(assigned_memory_usage, 12) OVER s AS assigned_memory_usage_lag12,
        lag(unmapped_page_cache, 12) OVER s AS unmapped_page_cache_lag12,
        lag(total_page_cache, 12) OVER s AS total_page_cache_lag12,
        lag(maximum_memory_usage, 12) OVER s AS maximum_memory_usage_lag12,
        lag(disk_io_time, 12) OVER s AS disk_io_time_lag12,
        lag(local_disk_space_usage, 12) OVER s AS local_disk_space_usage_lag12,
        lag(maximum_cpu_rate, 12) OVER s AS maximum_cpu_rate_lag12,
        lag(maximum_disk_io_time, 12) OVER s AS maximum_disk_io_time_lag12,
        lag(cycles_per_instruction, 12) OVER s AS cycles_per_instruction_lag12,
        lag(memory_accesses_per_instruction, 12) OVER s AS memory_accesses_per_instruction_lag12,
        lag(cpu_ratio_usage, 12) OVER s AS cpu_ratio_usage_lag12,
        lag(memory_ratio_usage, 12) OVER s AS memory_ratio_usage_lag12,
        lag(disk_ratio_usage, 12) OVER s AS disk_ratio_usage_lag12,
        lag(efficiency, 12) OVER s AS efficiency_lag12,
        lag(cpu_rate, 11) OVER s AS cpu_rate_lag11,
        lag(canonical_memory_usage, 11) OVER s AS canonical_memory_usage_lag11,
        lag(assigned_memory_usage, 11) OVER s AS assigned_memory_usage_lag11,
        lag(unmapped_page_cache, 11) OVER s AS unmapped_page_cache_lag11,
        lag(total_page_cache, 11) OVER s AS total_page_cache_lag11,
        lag(maximum_memory_usage, 11) OVER s AS maximum_memory_usage_lag11,
        lag(disk_io_time, 11) OVER s AS disk_io_time_lag11,
        lag(local_disk_space_usage, 11) OVER s AS local_disk_space_usage_lag11,
        lag(maximum_cpu_rate, 11) OVER s AS maximum_cpu_rate_lag11,
        lag(maximum_disk_io_time, 11) OVER s AS maximum_disk_io_time_lag11,
        lag(cycles_per_instruction, 11) OVER s AS cycles_per_instruction_lag11,
        lag(memory_accesses_per_instruction, 11) OVER s AS memory_accesses_per_instruction_lag11,
        lag(cpu_ratio_usage, 11) OVER s AS cpu_ratio_usage_lag11,
        lag(memory_ratio_usage, 11) OVER s AS memory_ratio_usage_lag11,
        lag(disk_ratio_usage, 11) OVER s AS disk_ratio_usage_lag11,
        lag(efficiency, 11) OVER s AS efficiency_lag11,
        lag(cpu_rate, 10) OVER s AS cpu_rate_lag10,
        lag(canonical_memory_usage, 10) OVER s AS canonical_memory_usage_lag10,
        lag(assigned_memory_usage, 10) OVER s AS assigned_memory_usage_lag10,
        lag(unmapped_page_cache, 10) OVER s AS unmapped_page_cache_lag10,
        lag(total_page_cache, 10) OVER s AS total_page_cache_lag10,
        lag(maximum_memory_usage, 10) OVER s AS maximum_memory_usage_lag10,
        lag(disk_io_time, 10) OVER s AS disk_io_time_lag10,
        lag(local_disk_space_usage, 10) OVER s AS local_disk_space_usage_lag10,
        lag(maximum_cpu_rate, 10) OVER s AS maximum_cpu_rate_lag10,
        lag(maximum_disk_io_time, 10) OVER s AS maximum_disk_io_time_lag10,
        lag(cycles_per_instruction, 10) OVER s AS cycles_per_instruction_lag10,
        lag(memory_accesses_per_instruction, 10) OVER s AS memory_accesses_per_instruction_lag10,
        lag(cpu_ratio_usage, 10) OVER s AS cpu_ratio_usage_lag10,
        lag(memory_ratio_usage, 10) OVER s AS memory_ratio_usage_lag10,
        lag(disk_ratio_usage, 10) OVER s AS disk_ratio_usage_lag10,
        lag(efficiency, 10) OVER s AS efficiency_lag10,
        lag(cpu_rate, 9) OVER s AS cpu_rate_lag9,
        lag(canonical_memory_usage, 9) OVER s AS canonical_memory_usage_lag9,
        lag(assigned_memory_usage, 9) OVER s AS assigned_memory_usage_lag9,
        lag(unmapped_page_cache, 9) OVER s AS unmapped_page_cache_lag9,
        lag(total_page_cache, 9) OVER s AS total_page_cache_lag9,
        lag(maximum_memory_usage, 9) OVER s AS maximum_memory_usage_lag9,
        lag(disk_io_time, 9) OVER s AS disk_io_time_lag9,
        lag(local_disk_space_usage, 9) OVER s AS local_disk_space_usage_lag9,
        lag(maximum_cpu_rate, 9) OVER s AS maximum_cpu_rate_lag9,
        lag(maximum_disk_io_time, 9) OVER s AS maximum_disk_io_time_lag9,
        lag(cycles_per_instruction, 9) OVER s AS cycles_per_instruction_lag9,
        lag(memory_accesses_per_instruction, 9) OVER s AS memory_accesses_per_instruction_lag9,
        lag(cpu_ratio_usage, 9) OVER s AS cpu_ratio_usage_lag9,
        lag(memory_ratio_usage, 9) OVER s AS memory_ratio_usage_lag9,
        lag(disk_ratio_usage, 9) OVER s AS disk_ratio_usage_lag9,
        lag(efficiency, 9) OVER s AS efficiency_lag9,
        lag(cpu_rate, 8) OVER s AS cpu_rate_lag8,
        lag(canonical_memory_usage, 8) OVER s AS canonical_memory_usage_lag8,
        lag(assigned_memory_usage, 8) OVER s AS assigned_memory_usage_lag8,
        lag(unmapped_page_cache, 8) OVER s AS unmapped_page_cache_lag8,
        lag(total_page_cache, 8) OVER s AS total_page_cache_lag8,
        lag(maximum_memory_usage, 8) OVER s AS maximum_memory_usage_lag8,
        lag(disk_io_time, 8) OVER s AS disk_io_time_lag8,
        lag(local_disk_space_usage, 8) OVER s AS local_disk_space_usage_lag8,
        lag(maximum_cpu_rate, 8) OVER s AS maximum_cpu_rate_lag8,
        lag(maximum_disk_io_time, 8) OVER s AS maximum_disk_io_time_lag8,
        lag(cycles_per_instruction, 8) OVER s AS cycles_per_instruction_lag8,
        lag(memory_accesses_per_instruction, 8) OVER s AS memory_accesses_per_instruction_lag8,
        lag(cpu_ratio_usage, 8) OVER s AS cpu_ratio_usage_lag8,
        lag(memory_ratio_usage, 8) OVER s AS memory_ratio_usage_lag8,
        lag(disk_ratio_usage, 8) OVER s AS disk_ratio_usage_lag8,
        lag(efficiency, 8) OVER s AS efficiency_lag8,
        lag(cpu_rate, 7) OVER s AS cpu_rate_lag7,
        lag(canonical_memory_usage, 7) OVER s AS canonical_memory_usage_lag7,
        lag(assigned_memory_usage, 7) OVER s AS assigned_memory_usage_lag7,
        lag(unmapped_page_cache, 7) OVER s AS unmapped_page_cache_lag7,
        lag(total_page_cache, 7) OVER s AS total_page_cache_lag7,
        lag(maximum_memory_usage, 7) OVER s AS maximum_memory_usage_lag7,
        lag(disk_io_time, 7) OVER s AS disk_io_time_lag7,
        lag(local_disk_space_usage, 7) OVER s AS local_disk_space_usage_lag7,
        lag(maximum_cpu_rate, 7) OVER s AS maximum_cpu_rate_lag7,
        lag(maximum_disk_io_time, 7) OVER s AS maximum_disk_io_time_lag7,
        lag(cycles_per_instruction, 7) OVER s AS cycles_per_instruction_lag7,
        lag(memory_accesses_per_instruction, 7) OVER s AS memory_accesses_per_instruction_lag7,
        lag(cpu_ratio_usage, 7) OVER s AS cpu_ratio_usage_lag7,
        lag(memory_ratio_usage, 7) OVER s AS memory_ratio_usage_lag7,
        lag(disk_ratio_usage, 7) OVER s AS disk_ratio_usage_lag7,
        lag(efficiency, 7) OVER s AS efficiency_lag7,
        lag(cpu_rate, 6) OVER s AS cpu_rate_lag6,
        lag(canonical_memory_usage, 6) OVER s AS canonical_memory_usage_lag6,
        lag(assigned_memory_usage, 6) OVER s AS assigned_memory_usage_lag6,
        lag(unmapped_page_cache, 6) OVER s AS unmapped_page_cache_lag6,
        lag(total_page_cache, 6) OVER s AS total_page_cache_lag6,
        lag(maximum_memory_usage, 6) OVER s AS maximum_memory_usage_lag6,
        lag(disk_io_time, 6) OVER s AS disk_io_time_lag6,
        lag(local_disk_space_usage, 6) OVER s AS local_disk_space_usage_lag6,
        lag(maximum_cpu_rate, 6) OVER s AS maximum_cpu_rate_lag6,
        lag(maximum_disk_io_time, 6) OVER s AS maximum_disk_io_time_lag6,
        lag(cycles_per_instruction, 6) OVER s AS cycles_per_instruction_lag6,
        lag(memory_accesses_per_instruction, 6) OVER s AS memory_accesses_per_instruction_lag6,
        lag(cpu_ratio_usage, 6) OVER s AS cpu_ratio_usage_lag6,
        lag(memory_ratio_usage, 6) OVER s AS memory_ratio_usage_lag6,
        lag(disk_ratio_usage, 6) OVER s AS disk_ratio_usage_lag6,
        lag(efficiency, 6) OVER s AS efficiency_lag6,
        lag(cpu_rate, 5) OVER s AS cpu_rate_lag5,
        lag(canonical_memory_usage, 5) OVER s AS canonical_memory_usage_lag5,
        lag(assigned_memory_usage, 5) OVER s AS assigned_memory_usage_lag5,
        lag(unmapped_page_cache, 5) OVER s AS unmapped_page_cache_lag5,
        lag(total_page_cache, 5) OVER s AS total_page_cache_lag5,
        lag(maximum_memory_usage, 5) OVER s AS maximum_memory_usage_lag5,
        lag(disk_io_time, 5) OVER s AS disk_io_time_lag5,
        lag(local_disk_space_usage, 5) OVER s AS local_disk_space_usage_lag5,
        lag(maximum_cpu_rate, 5) OVER s AS maximum_cpu_rate_lag5,
        lag(maximum_disk_io_time, 5) OVER s AS maximum_disk_io_time_lag5,
        lag(cycles_per_instruction, 5) OVER s AS cycles_per_instruction_lag5,
        lag(memory_accesses_per_instruction, 5) OVER s AS memory_accesses_per_instruction_lag5,
        lag(cpu_ratio_usage, 5) OVER s AS cpu_ratio_usage_lag5,
        lag(memory_ratio_usage, 5) OVER s AS memory_ratio_usage_lag5,
        lag(disk_ratio_usage, 5) OVER s AS disk_ratio_usage_lag5,
        lag(efficiency, 5) OVER s AS efficiency_lag5,
        lag(cpu_rate, 4) OVER s AS cpu_rate_lag4,
        lag(canonical_memory_usage, 4) OVER s AS canonical_memory_usage_lag4,
        lag(assigned_memory_usage, 4) OVER s AS assigned_memory_usage_lag4,
        lag(unmapped_page_cache, 4) OVER s AS unmapped_page_cache_lag4,
        lag(total_page_cache, 4) OVER s AS total_page_cache_lag4,
        lag(maximum_memory_usage, 4) OVER s AS maximum_memory_usage_lag4,
        lag(disk_io_time, 4) OVER s AS disk_io_time_lag4,
        lag(local_disk_space_usage, 4) OVER s AS local_disk_space_usage_lag4,
        lag(maximum_cpu_rate, 4) OVER s AS maximum_cpu_rate_lag4,
        lag(maximum_disk_io_time, 4) OVER s AS maximum_disk_io_time_lag4,
        lag(cycles_per_instruction, 4) OVER s AS cycles_per_instruction_lag4,
        lag(memory_accesses_per_instruction, 4) OVER s AS memory_accesses_per_instruction_lag4,
        lag(cpu_ratio_usage, 4) OVER s AS cpu_ratio_usage_lag4,
        lag(memory_ratio_usage, 4) OVER s AS memory_ratio_usage_lag4,
        lag(disk_ratio_usage, 4) OVER s AS disk_ratio_usage_lag4,
        lag(efficiency, 4) OVER s AS efficiency_lag4,
        lag(cpu_rate, 3) OVER s AS cpu_rate_lag3,
        lag(canonical_memory_usage, 3) OVER s AS canonical_memory_usage_lag3,
        lag(assigned_memory_usage, 3) OVER s AS assigned_memory_usage_lag3,
        lag(unmapped_page_cache, 3) OVER s AS unmapped_page_cache_lag3,
        lag(total_page_cache, 3) OVER s AS total_page_cache_lag3,
        lag(maximum_memory_usage, 3) OVER s AS maximum_memory_usage_lag3,
        lag(disk_io_time, 3) OVER s AS disk_io_time_lag3,
        lag(local_disk_space_usage, 3) OVER s AS local_disk_space_usage_lag3,
        lag(maximum_cpu_rate, 3) OVER s AS maximum_cpu_rate_lag3,
        lag(maximum_disk_io_time, 3) OVER s AS maximum_disk_io_time_lag3,
        lag(cycles_per_instruction, 3) OVER s AS cycles_per_instruction_lag3,
        lag(memory_accesses_per_instruction, 3) OVER s AS memory_accesses_per_instruction_lag3,
        lag(cpu_ratio_usage, 3) OVER s AS cpu_ratio_usage_lag3,
        lag(memory_ratio_usage, 3) OVER s AS memory_ratio_usage_lag3,
        lag(disk_ratio_usage, 3) OVER s AS disk_ratio_usage_lag3,
        lag(efficiency, 3) OVER s AS efficiency_lag3,
        lag(cpu_rate, 2) OVER s AS cpu_rate_lag2,
        lag(canonical_memory_usage, 2) OVER s AS canonical_memory_usage_lag2,
        lag(assigned_memory_usage, 2) OVER s AS assigned_memory_usage_lag2,
        lag(unmapped_page_cache, 2) OVER s AS unmapped_page_cache_lag2,
        lag(total_page_cache, 2) OVER s AS total_page_cache_lag2,
        lag(maximum_memory_usage, 2) OVER s AS maximum_memory_usage_lag2,
        lag(disk_io_time, 2) OVER s AS disk_io_time_lag2,
        lag(local_disk_space_usage, 2) OVER s AS local_disk_space_usage_lag2,
        lag(maximum_cpu_rate, 2) OVER s AS maximum_cpu_rate_lag2,
        lag(maximum_disk_io_time, 2) OVER s AS maximum_disk_io_time_lag2,
        lag(cycles_per_instruction, 2) OVER s AS cycles_per_instruction_lag2,
        lag(memory_accesses_per_instruction, 2) OVER s AS memory_accesses_per_instruction_lag2,
        lag(cpu_ratio_usage, 2) OVER s AS cpu_ratio_usage_lag2,
        lag(memory_ratio_usage, 2) OVER s AS memory_ratio_usage_lag2,
        lag(disk_ratio_usage, 2) OVER s AS disk_ratio_usage_lag2,
        lag(efficiency, 2) OVER s AS efficiency_lag2,
        lag(cpu_rate, 1) OVER s AS cpu_rate_lag1,
        lag(canonical_memory_usage, 1) OVER s AS canonical_memory_usage_lag1,
        lag(assigned_memory_usage, 1) OVER s AS assigned_memory_usage_lag1,
        lag(unmapped_page_cache, 1) OVER s AS unmapped_page_cache_lag1,
        lag(total_page_cache, 1) OVER s AS total_page_cache_lag1,
        lag(maximum_memory_usage, 1) OVER s AS maximum_memory_usage_lag1,
        lag(disk_io_time, 1) OVER s AS disk_io_time_lag1,
        lag(local_disk_space_usage, 1) OVER s AS local_disk_space_usage_lag1,
        lag(maximum_cpu_rate, 1) OVER s AS maximum_cpu_rate_lag1,
        lag(maximum_disk_io_time, 1) OVER s AS maximum_disk_io_time_lag1,
        lag(cycles_per_instruction, 1) OVER s AS cycles_per_instruction_lag1,
        lag(memory_accesses_per_instruction, 1) OVER s AS memory_accesses_per_instruction_lag1,
        lag(cpu_ratio_usage, 1) OVER s AS cpu_ratio_usage_lag1,
        lag(memory_ratio_usage, 1) OVER s AS memory_ratio_usage_lag1,
        lag(disk_ratio_usage, 1) OVER s AS disk_ratio_usage_lag1,
        lag(efficiency, 1) OVER s AS efficiency_lag1
    FROM full_scaled WINDOW s AS (PARTITION BY job_id ORDER BY end_time)
),
filled AS (
    SELECT job_id, end_time, step, efficiency,
        coalesce(cpu_rate_lag12, avg(cpu_rate_lag12) OVER j, 0.0) AS cpu_rate_lag12,
        coalesce(canonical_memory_usage_lag12, avg(canonical_memory_usage_lag12) OVER j, 0.0) AS canonical_memory_usage_lag12,
        coalesce(assigned_memory_usage_lag12, avg(assigned_memory_usage_lag12) OVER j, 0.0) AS assigned_memory_usage_lag12,
        coalesce(unmapped_page_cache_lag12, avg(unmapped_page_cache_lag12) OVER j, 0.0) AS unmapped_page_cache_lag12,
        coalesce(total_page_cache_lag12, avg(total_page_cache_lag12) OVER j, 0.0) AS total_page_cache_lag12,
        coalesce(maximum_memory_usage_lag12, avg(maximum_memory_usage_lag12) OVER j, 0.0) AS maximum_memory_usage_lag12,
        coalesce(disk_io_time_lag12, avg(disk_io_time_lag12) OVER j, 0.0) AS disk_io_time_lag12,
        coalesce(local_disk_space_usage_lag12, avg(local_disk_space_usage_lag12) OVER j, 0.0) AS local_disk_space_usage_lag12,
        coalesce(maximum_cpu_rate_lag12, avg(maximum_cpu_rate_lag12) OVER j, 0.0) AS maximum_cpu_rate_lag12,
        coalesce(maximum_disk_io_time_lag12, avg(maximum_disk_io_time_lag12) OVER j, 0.0) AS maximum_disk_io_time_lag12,
        coalesce(cycles_per_instruction_lag12, avg(cycles_per_instruction_lag12) OVER j, 0.0) AS cycles_per_instruction_lag12,
        coalesce(memory_accesses_per_instruction_lag12, avg(memory_accesses_per_instruction_lag12) OVER j, 0.0) AS memory_accesses_per_instruction_lag12,
        coalesce(cpu_ratio_usage_lag12, avg(cpu_ratio_usage_lag12) OVER j, 0.0) AS cpu_ratio_usage_lag12,
        coalesce(memory_ratio_usage_lag12, avg(memory_ratio_usage_lag12) OVER j, 0.0) AS memory_ratio_usage_lag12,
        coalesce(disk_ratio_usage_lag12, avg(disk_ratio_usage_lag12) OVER j, 0.0) AS disk_ratio_usage_lag12,
        coalesce(efficiency_lag12, avg(efficiency_lag12) OVER j, 0.0) AS efficiency_lag12,
        coalesce(cpu_rate_lag11, avg(cpu_rate_lag11) OVER j, 0.0) AS cpu_rate_lag11,
        coalesce(canonical_memory_usage_lag11, avg(canonical_memory_usage_lag11) OVER j, 0.0) AS canonical_memory_usage_lag11,
        coalesce(assigned_memory_usage_lag11, avg(assigned_memory_usage_lag11) OVER j, 0.0) AS assigned_memory_usage_lag11,
        coalesce(unmapped_page_cache_lag11, avg(unmapped_page_cache_lag11) OVER j, 0.0) AS unmapped_page_cache_lag11,
        coalesce(total_page_cache_lag11, avg(total_page_cache_lag11) OVER j, 0.0) AS total_page_cache_lag11,
        coalesce(maximum_memory_usage_lag11, avg(maximum_memory_usage_lag11) OVER j, 0.0) AS maximum_memory_usage_lag11,
        coalesce(disk_io_time_lag11, avg(disk_io_time_lag11) OVER j, 0.0) AS disk_io_time_lag11,
        coalesce(local_disk_space_usage_lag11, avg(local_disk_space_usage_lag11) OVER j, 0.0) AS local_disk_space_usage_lag11,
        coalesce(maximum_cpu_rate_lag11, avg(maximum_cpu_rate_lag11) OVER j, 0.0) AS maximum_cpu_rate_lag11,
        coalesce(maximum_disk_io_time_lag11, avg(maximum_disk_io_time_lag11) OVER j, 0.0) AS maximum_disk_io_time_lag11,
        coalesce(cycles_per_instruction_lag11, avg(cycles_per_instruction_lag11) OVER j, 0.0) AS cycles_per_instruction_lag11,
        coalesce(memory_accesses_per_instruction_lag11, avg(memory_accesses_per_instruction_lag11) OVER j, 0.0) AS memory_accesses_per_instruction_lag11,
        coalesce(cpu_ratio_usage_lag11, avg(cpu_ratio_usage_lag11) OVER j, 0.0) AS cpu_ratio_usage_lag11,
        coalesce(memory_ratio_usage_lag11, avg(memory_ratio_usage_lag11) OVER j, 0.0) AS memory_ratio_usage_lag11,
        coalesce(disk_ratio_usage_lag11, avg(disk_ratio_usage_lag11) OVER j, 0.0) AS disk_ratio_usage_lag11,
        coalesce(efficiency_lag11, avg(efficiency_lag11) OVER j, 0.0) AS efficiency_lag11,
        coalesce(cpu_rate_lag10, avg(cpu_rate_lag10) OVER j, 0.0) AS cpu_rate_lag10,
        coalesce(canonical_memory_usage_lag10, avg(canonical_memory_usage_lag10) OVER j, 0.0) AS canonical_memory_usage_lag10,
        coalesce(assigned_memory_usage_lag10, avg(assigned_memory_usage_lag10) OVER j, 0.0) AS assigned_memory_usage_lag10,
        coalesce(unmapped_page_cache_lag10, avg(unmapped_page_cache_lag10) OVER j, 0.0) AS unmapped_page_cache_lag10,
        coalesce(total_page_cache_lag10, avg(total_page_cache_lag10) OVER j, 0.0) AS total_page_cache_lag10,
        coalesce(maximum_memory_usage_lag10, avg(maximum_memory_usage_lag10) OVER j, 0.0) AS maximum_memory_usage_lag10,
        coalesce(disk_io_time_lag10, avg(disk_io_time_lag10) OVER j, 0.0) AS disk_io_time_lag10,
        coalesce(local_disk_space_usage_lag10, avg(local_disk_space_usage_lag10) OVER j, 0.0) AS local_disk_space_usage_lag10,
        coalesce(maximum_cpu_rate_lag10, avg(maximum_cpu_rate_lag10) OVER j, 0.0) AS maximum_cpu_rate_lag10,
        coalesce(maximum_disk_io_time_lag10, avg(maximum_disk_io_time_lag10) OVER j, 0.0) AS maximum_disk_io_time_lag10,
        coalesce(cycles_per_instruction_lag10, avg(cycles_per_instruction_lag10) OVER j, 0.0) AS cycles_per_instruction_lag10,
        coalesce(memory_accesses_per_instruction_lag10, avg(memory_accesses_per_instruction_lag10) OVER j, 0.0) AS memory_accesses_per_instruction_lag10,
        coalesce(cpu_ratio_usage_lag10, avg(cpu_ratio_usage_lag10) OVER j, 0.0) AS cpu_ratio_usage_lag10,
        coalesce(memory_ratio_usage_lag10, avg(memory_ratio_usage_lag10) OVER j, 0.0) AS memory_ratio_usage_lag10,
        coalesce(disk_ratio_usage_lag10, avg(disk_ratio_usage_lag10) OVER j, 0.0) AS disk_ratio_usage_lag10,
        coalesce(efficiency_lag10, avg(efficiency_lag10) OVER j, 0.0) AS efficiency_lag10,
        coalesce(cpu_rate_lag9, avg(cpu_rate_lag9) OVER j, 0.0) AS cpu_rate_lag9,
        coalesce(canonical_memory_usage_lag9, avg(canonical_memory_usage_lag9) OVER j, 0.0) AS canonical_memory_usage_lag9,
        coalesce(assigned_memory_usage_lag9, avg(assigned_memory_usage_lag9) OVER j, 0.0) AS assigned_memory_usage_lag9,
        coalesce(unmapped_page_cache_lag9, avg(unmapped_page_cache_lag9) OVER j, 0.0) AS unmapped_page_cache_lag9,
        coalesce(total_page_cache_lag9, avg(total_page_cache_lag9) OVER j, 0.0) AS total_page_cache_lag9,
        coalesce(maximum_memory_usage_lag9, avg(maximum_memory_usage_lag9) OVER j, 0.0) AS maximum_memory_usage_lag9,
        coalesce(disk_io_time_lag9, avg(disk_io_time_lag9) OVER j, 0.0) AS disk_io_time_lag9,
        coalesce(local_disk_space_usage_lag9, avg(local_disk_space_usage_lag9) OVER j, 0.0) AS local_disk_space_usage_lag9,
        coalesce(maximum_cpu_rate_lag9, avg(maximum_cpu_rate_lag9) OVER j, 0.0) AS maximum_cpu_rate_lag9,
        coalesce(maximum_disk_io_time_lag9, avg(maximum_disk_io_time_lag9) OVER j, 0.0) AS maximum_disk_io_time_lag9,
        coalesce(cycles_per_instruction_lag9, avg(cycles_per_instruction_lag9) OVER j, 0.0) AS cycles_per_instruction_lag9,
        coalesce(memory_accesses_per_instruction_lag9, avg(memory_accesses_per_instruction_lag9) OVER j, 0.0) AS memory_accesses_per_instruction_lag9,
        coalesce(cpu_ratio_usage_lag9, avg(cpu_ratio_usage_lag9) OVER j, 0.0) AS cpu_ratio_usage_lag9,
        coalesce(memory_ratio_usage_lag9, avg(memory_ratio_usage_lag9) OVER j, 0.0) AS memory_ratio_usage_lag9,
        coalesce(disk_ratio_usage_lag9, avg(disk_ratio_usage_lag9) OVER j, 0.0) AS disk_ratio_usage_lag9,
        coalesce(efficiency_lag9, avg(efficiency_lag9) OVER j, 0.0) AS efficiency_lag9,
        coalesce(cpu_rate_lag8, avg(cpu_rate_lag8) OVER j, 0.0) AS cpu_rate_lag8,
        coalesce(canonical_memory_usage_lag8, avg(canonical_memory_usage_lag8) OVER j, 0.0) AS canonical_memory_usage_lag8,
        coalesce(assigned_memory_usage_lag8, avg(assigned_memory_usage_lag8) OVER j, 0.0) AS assigned_memory_usage_lag8,
        coalesce(unmapped_page_cache_lag8, avg(unmapped_page_cache_lag8) OVER j, 0.0) AS unmapped_page_cache_lag8,
        coalesce(total_page_cache_lag8, avg(total_page_cache_lag8) OVER j, 0.0) AS total_page_cache_lag8,
        coalesce(maximum_memory_usage_lag8, avg(maximum_memory_usage_lag8) OVER j, 0.0) AS maximum_memory_usage_lag8,
        coalesce(disk_io_time_lag8, avg(disk_io_time_lag8) OVER j, 0.0) AS disk_io_time_lag8,
        coalesce(local_disk_space_usage_lag8, avg(local_disk_space_usage_lag8) OVER j, 0.0) AS local_disk_space_usage_lag8,
        coalesce(maximum_cpu_rate_lag8, avg(maximum_cpu_rate_lag8) OVER j, 0.0) AS maximum_cpu_rate_lag8,
        coalesce(maximum_disk_io_time_lag8, avg(maximum_disk_io_time_lag8) OVER j, 0.0) AS maximum_disk_io_time_lag8,
        coalesce(cycles_per_instruction_lag8, avg(cycles_per_instruction_lag8) OVER j, 0.0) AS cycles_per_instruction_lag8,
        coalesce(memory_accesses_per_instruction_lag8, avg(memory_accesses_per_instruction_lag8) OVER j, 0.0) AS memory_accesses_per_instruction_lag8,
        coalesce(cpu_ratio_usage_lag8, avg(cpu_ratio_usage_lag8) OVER j, 0.0) AS cpu_ratio_usage_lag8,
        coalesce(memory_ratio_usage_lag8, avg(memory_ratio_usage_lag8) OVER j, 0.0) AS memory_ratio_usage_lag8,
        coalesce(disk_ratio_usage_lag8, avg(disk_ratio_usage_lag8) OVER j, 0.0) AS disk_ratio_usage_lag8,
        coalesce(efficiency_lag8, avg(efficiency_lag8) OVER j, 0.0) AS efficiency_lag8,
        coalesce(cpu_rate_lag7, avg(cpu_rate_lag7) OVER j, 0.0) AS cpu_rate_lag7,
        coalesce(canonical_memory_usage_lag7, avg(canonical_memory_usage_lag7) OVER j, 0.0) AS canonical_memory_usage_lag7,
        coalesce(assigned_memory_usage_lag7, avg(assigned_memory_usage_lag7) OVER j, 0.0) AS assigned_memory_usage_lag7,
        coalesce(unmapped_page_cache_lag7, avg(unmapped_page_cache_lag7) OVER j, 0.0) AS unmapped_page_cache_lag7,
        coalesce(total_page_cache_lag7, avg(total_page_cache_lag7) OVER j, 0.0) AS total_page_cache_lag7,
        coalesce(maximum_memory_usage_lag7, avg(maximum_memory_usage_lag7) OVER j, 0.0) AS maximum_memory_usage_lag7,
        coalesce(disk_io_time_lag7, avg(disk_io_time_lag7) OVER j, 0.0) AS disk_io_time_lag7,
        coalesce(local_disk_space_usage_lag7, avg(local_disk_space_usage_lag7) OVER j, 0.0) AS local_disk_space_usage_lag7,
        coalesce(maximum_cpu_rate_lag7, avg(maximum_cpu_rate_lag7) OVER j, 0.0) AS maximum_cpu_rate_lag7,
        coalesce(maximum_disk_io_time_lag7, avg(maximum_disk_io_time_lag7) OVER j, 0.0) AS maximum_disk_io_time_lag7,
        coalesce(cycles_per_instruction_lag7, avg(cycles_per_instruction_lag7) OVER j, 0.0) AS cycles_per_instruction_lag7,
        coalesce(memory_accesses_per_instruction_lag7, avg(memory_accesses_per_instruction_lag7) OVER j, 0.0) AS memory_accesses_per_instruction_lag7,
        coalesce(cpu_ratio_usage_lag7, avg(cpu_ratio_usage_lag7) OVER j, 0.0) AS cpu_ratio_usage_lag7,
        coalesce(memory_ratio_usage_lag7, avg(memory_ratio_usage_lag7) OVER j, 0.0) AS memory_ratio_usage_lag7,
        coalesce(disk_ratio_usage_lag7, avg(disk_ratio_usage_lag7) OVER j, 0.0) AS disk_ratio_usage_lag7,
        coalesce(efficiency_lag7, avg(efficiency_lag7) OVER j, 0.0) AS efficiency_lag7,
        coalesce(cpu_rate_lag6, avg(cpu_rate_lag6) OVER j, 0.0) AS cpu_rate_lag6,
        coalesce(canonical_memory_usage_lag6, avg(canonical_memory_usage_lag6) OVER j, 0.0) AS canonical_memory_usage_lag6,
        coalesce(assigned_memory_usage_lag6, avg(assigned_memory_usage_lag6) OVER j, 0.0) AS assigned_memory_usage_lag6,
        coalesce(unmapped_page_cache_lag6, avg(unmapped_page_cache_lag6) OVER j, 0.0) AS unmapped_page_cache_lag6,
        coalesce(total_page_cache_lag6, avg(total_page_cache_lag6) OVER j, 0.0) AS total_page_cache_lag6,
        coalesce(maximum_memory_usage_lag6, avg(maximum_memory_usage_lag6) OVER j, 0.0) AS maximum_memory_usage_lag6,
        coalesce(disk_io_time_lag6, avg(disk_io_time_lag6) OVER j, 0.0) AS disk_io_time_lag6,
        coalesce(local_disk_space_usage_lag6, avg(local_disk_space_usage_lag6) OVER j, 0.0) AS local_disk_space_usage_lag6,
        coalesce(maximum_cpu_rate_lag6, avg(maximum_cpu_rate_lag6) OVER j, 0.0) AS maximum_cpu_rate_lag6,
        coalesce(maximum_disk_io_time_lag6, avg(maximum_disk_io_time_lag6) OVER j, 0.0) AS maximum_disk_io_time_lag6,
        coalesce(cycles_per_instruction_lag6, avg(cycles_per_instruction_lag6) OVER j, 0.0) AS cycles_per_instruction_lag6,
        coalesce(memory_accesses_per_instruction_lag6, avg(memory_accesses_per_instruction_lag6) OVER j, 0.0) AS memory_accesses_per_instruction_lag6,
        coalesce(cpu_ratio_usage_lag6, avg(cpu_ratio_usage_lag6) OVER j, 0.0) AS cpu_ratio_usage_lag6,
        coalesce(memory_ratio_usage_lag6, avg(memory_ratio_usage_lag6) OVER j, 0.0) AS memory_ratio_usage_lag6,
        coalesce(disk_ratio_usage_lag6, avg(disk_ratio_usage_lag6) OVER j, 0.0) AS disk_ratio_usage_lag6,
        coalesce(efficiency_lag6, avg(efficiency_lag6) OVER j, 0.0) AS efficiency_lag6,
        coalesce(cpu_rate_lag5, avg(cpu_rate_lag5) OVER j, 0.0) AS cpu_rate_lag5,
        coalesce(canonical_memory_usage_lag5, avg(canonical_memory_usage_lag5) OVER j, 0.0) AS canonical_memory_usage_lag5,
        coalesce(assigned_memory_usage_lag5, avg(assigned_memory_usage_lag5) OVER j, 0.0) AS assigned_memory_usage_lag5,
        coalesce(unmapped_page_cache_lag5, avg(unmapped_page_cache_lag5) OVER j, 0.0) AS unmapped_page_cache_lag5,
        coalesce(total_page_cache_lag5, avg(total_page_cache_lag5) OVER j, 0.0) AS total_page_cache_lag5,
        coalesce(maximum_memory_usage_lag5, avg(maximum_memory_usage_lag5) OVER j, 0.0) AS maximum_memory_usage_lag5,
        coalesce(disk_io_time_lag5, avg(disk_io_time_lag5) OVER j, 0.0) AS disk_io_time_lag5,
        coalesce(local_disk_space_usage_lag5, avg(local_disk_space_usage_lag5) OVER j, 0.0) AS local_disk_space_usage_lag5,
        coalesce(maximum_cpu_rate_lag5, avg(maximum_cpu_rate_lag5) OVER j, 0.0) AS maximum_cpu_rate_lag5,
        coalesce(maximum_disk_io_time_lag5, avg(maximum_disk_io_time_lag5) OVER j, 0.0) AS maximum_disk_io_time_lag5,
        coalesce(cycles_per_instruction_lag5, avg(cycles_per_instruction_lag5) OVER j, 0.0) AS cycles_per_instruction_lag5,
        coalesce(memory_accesses_per_instruction_lag5, avg(memory_accesses_per_instruction_lag5) OVER j, 0.0) AS memory_accesses_per_instruction_lag5,
        coalesce(cpu_ratio_usage_lag5, avg(cpu_ratio_usage_lag5) OVER j, 0.0) AS cpu_ratio_usage_lag5,
        coalesce(memory_ratio_usage_lag5, avg(memory_ratio_usage_lag5) OVER j, 0.0) AS memory_ratio_usage_lag5,
        coalesce(disk_ratio_usage_lag5, avg(disk_ratio_usage_lag5) OVER j, 0.0) AS disk_ratio_usage_lag5,
        coalesce(efficiency_lag5, avg(efficiency_lag5) OVER j, 0.0) AS efficiency_lag5,
        coalesce(cpu_rate_lag4, avg(cpu_rate_lag4) OVER j, 0.0) AS cpu_rate_lag4,
        coalesce(canonical_memory_usage_lag4, avg(canonical_memory_usage_lag4) OVER j, 0.0) AS canonical_memory_usage_lag4,
        coalesce(assigned_memory_usage_lag4, avg(assigned_memory_usage_lag4) OVER j, 0.0) AS assigned_memory_usage_lag4,
        coalesce(unmapped_page_cache_lag4, avg(unmapped_page_cache_lag4) OVER j, 0.0) AS unmapped_page_cache_lag4,
        coalesce(total_page_cache_lag4, avg(total_page_cache_lag4) OVER j, 0.0) AS total_page_cache_lag4,
        coalesce(maximum_memory_usage_lag4, avg(maximum_memory_usage_lag4) OVER j, 0.0) AS maximum_memory_usage_lag4,
        coalesce(disk_io_time_lag4, avg(disk_io_time_lag4) OVER j, 0.0) AS disk_io_time_lag4,
        coalesce(local_disk_space_usage_lag4, avg(local_disk_space_usage_lag4) OVER j, 0.0) AS local_disk_space_usage_lag4,
        coalesce(maximum_cpu_rate_lag4, avg(maximum_cpu_rate_lag4) OVER j, 0.0) AS maximum_cpu_rate_lag4,
        coalesce(maximum_disk_io_time_lag4, avg(maximum_disk_io_time_lag4) OVER j, 0.0) AS maximum_disk_io_time_lag4,
        coalesce(cycles_per_instruction_lag4, avg(cycles_per_instruction_lag4) OVER j, 0.0) AS cycles_per_instruction_lag4,
        coalesce(memory_accesses_per_instruction_lag4, avg(memory_accesses_per_instruction_lag4) OVER j, 0.0) AS memory_accesses_per_instruction_lag4,
        coalesce(cpu_ratio_usage_lag4, avg(cpu_ratio_usage_lag4) OVER j, 0.0) AS cpu_ratio_usage_lag4,
        coalesce(memory_ratio_usage_lag4, avg(memory_ratio_usage_lag4) OVER j, 0.0) AS memory_ratio_usage_lag4,
        coalesce(disk_ratio_usage_lag4, avg(disk_ratio_usage_lag4) OVER j, 0.0) AS disk_ratio_usage_lag4,
        coalesce(efficiency_lag4, avg(efficiency_lag4) OVER j, 0.0) AS efficiency_lag4,
        coalesce(cpu_rate_lag3, avg(cpu_rate_lag3) OVER j, 0.0) AS cpu_rate_lag3,
        coalesce(canonical_memory_usage_lag3, avg(canonical_memory_usage_lag3) OVER j, 0.0) AS canonical_memory_usage_lag3,
        coalesce(assigned_memory_usage_lag3, avg(assigned_memory_usage_lag3) OVER j, 0.0) AS assigned_memory_usage_lag3,
        coalesce(unmapped_page_cache_lag3, avg(unmapped_page_cache_lag3) OVER j, 0.0) AS unmapped_page_cache_lag3,
        coalesce(total_page_cache_lag3, avg(total_page_cache_lag3) OVER j, 0.0) AS total_page_cache_lag3,
        coalesce(maximum_memory_usage_lag3, avg(maximum_memory_usage_lag3) OVER j, 0.0) AS maximum_memory_usage_lag3,
        coalesce(disk_io_time_lag3, avg(disk_io_time_lag3) OVER j, 0.0) AS disk_io_time_lag3,
        coalesce(local_disk_space_usage_lag3, avg(local_disk_space_usage_lag3) OVER j, 0.0) AS local_disk_space_usage_lag3,
        coalesce(maximum_cpu_rate_lag3, avg(maximum_cpu_rate_lag3) OVER j, 0.0) AS maximum_cpu_rate_lag3,
        coalesce(maximum_disk_io_time_lag3, avg(maximum_disk_io_time_lag3) OVER j, 0.0) AS maximum_disk_io_time_lag3,
        coalesce(cycles_per_instruction_lag3, avg(cycles_per_instruction_lag3) OVER j, 0.0) AS cycles_per_instruction_lag3,
        coalesce(memory_accesses_per_instruction_lag3, avg(memory_accesses_per_instruction_lag3) OVER j, 0.0) AS memory_accesses_per_instruction_lag3,
        coalesce(cpu_ratio_usage_lag3, avg(cpu_ratio_usage_lag3) OVER j, 0.0) AS cpu_ratio_usage_lag3,
        coalesce(memory_ratio_usage_lag3, avg(memory_ratio_usage_lag3) OVER j, 0.0) AS memory_ratio_usage_lag3,
        coalesce(disk_ratio_usage_lag3, avg(disk_ratio_usage_lag3) OVER j, 0.0) AS disk_ratio_usage_lag3,
        coalesce(efficiency_lag3, avg(efficiency_lag3) OVER j, 0.0) AS efficiency_lag3,
        coalesce(cpu_rate_lag2, avg(cpu_rate_lag2) OVER j, 0.0) AS cpu_rate_lag2,
        coalesce(canonical_memory_usage_lag2, avg(canonical_memory_usage_lag2) OVER j, 0.0) AS canonical_memory_usage_lag2,
        coalesce(assigned_memory_usage_lag2, avg(assigned_memory_usage_lag2) OVER j, 0.0) AS assigned_memory_usage_lag2,
        coalesce(unmapped_page_cache_lag2, avg(unmapped_page_cache_lag2) OVER j, 0.0) AS unmapped_page_cache_lag2,
        coalesce(total_page_cache_lag2, avg(total_page_cache_lag2) OVER j, 0.0) AS total_page_cache_lag2,
        coalesce(maximum_memory_usage_lag2, avg(maximum_memory_usage_lag2) OVER j, 0.0) AS maximum_memory_usage_lag2,
        coalesce(disk_io_time_lag2, avg(disk_io_time_lag2) OVER j, 0.0) AS disk_io_time_lag2,
        coalesce(local_disk_space_usage_lag2, avg(local_disk_space_usage_lag2) OVER j, 0.0) AS local_disk_space_usage_lag2,
        coalesce(maximum_cpu_rate_lag2, avg(maximum_cpu_rate_lag2) OVER j, 0.0) AS maximum_cpu_rate_lag2,
        coalesce(maximum_disk_io_time_lag2, avg(maximum_disk_io_time_lag2) OVER j, 0.0) AS maximum_disk_io_time_lag2,
        coalesce(cycles_per_instruction_lag2, avg(cycles_per_instruction_lag2) OVER j, 0.0) AS cycles_per_instruction_lag2,
        coalesce(memory_accesses_per_instruction_lag2, avg(memory_accesses_per_instruction_lag2) OVER j, 0.0) AS memory_accesses_per_instruction_lag2,
        coalesce(cpu_ratio_usage_lag2, avg(cpu_ratio_usage_lag2) OVER j, 0.0) AS cpu_ratio_usage_lag2,
        coalesce(memory_ratio_usage_lag2, avg(memory_ratio_usage_lag2) OVER j, 0.0) AS memory_ratio_usage_lag2,
        coalesce(disk_ratio_usage_lag2, avg(disk_ratio_usage_lag2) OVER j, 0.0) AS disk_ratio_usage_lag2,
        coalesce(efficiency_lag2, avg(efficiency_lag2) OVER j, 0.0) AS efficiency_lag2,
        coalesce(cpu_rate_lag1, avg(cpu_rate_lag1) OVER j, 0.0) AS cpu_rate_lag1,
        coalesce(canonical_memory_usage_lag1, avg(canonical_memory_usage_lag1) OVER j, 0.0) AS canonical_memory_usage_lag1,
        coalesce(assigned_memory_usage_lag1, avg(assigned_memory_usage_lag1) OVER j, 0.0) AS assigned_memory_usage_lag1,
        coalesce(unmapped_page_cache_lag1, avg(unmapped_page_cache_lag1) OVER j, 0.0) AS unmapped_page_cache_lag1,
        coalesce(total_page_cache_lag1, avg(total_page_cache_lag1) OVER j, 0.0) AS total_page_cache_lag1,
        coalesce(maximum_memory_usage_lag1, avg(maximum_memory_usage_lag1) OVER j, 0.0) AS maximum_memory_usage_lag1,
        coalesce(disk_io_time_lag1, avg(disk_io_time_lag1) OVER j, 0.0) AS disk_io_time_lag1,
        coalesce(local_disk_space_usage_lag1, avg(local_disk_space_usage_lag1) OVER j, 0.0) AS local_disk_space_usage_lag1,
        coalesce(maximum_cpu_rate_lag1, avg(maximum_cpu_rate_lag1) OVER j, 0.0) AS maximum_cpu_rate_lag1,
        coalesce(maximum_disk_io_time_lag1, avg(maximum_disk_io_time_lag1) OVER j, 0.0) AS maximum_disk_io_time_lag1,
        coalesce(cycles_per_instruction_lag1, avg(cycles_per_instruction_lag1) OVER j, 0.0) AS cycles_per_instruction_lag1,
        coalesce(memory_accesses_per_instruction_lag1, avg(memory_accesses_per_instruction_lag1) OVER j, 0.0) AS memory_accesses_per_instruction_lag1,
        coalesce(cpu_ratio_usage_lag1, avg(cpu_ratio_usage_lag1) OVER j, 0.0) AS cpu_ratio_usage_lag1,
        coalesce(memory_ratio_usage_lag1, avg(memory_ratio_usage_lag1) OVER j, 0.0) AS memory_ratio_usage_lag1,
        coalesce(disk_ratio_usage_lag1, avg(disk_ratio_usage_lag1) OVER j, 0.0) AS disk_ratio_usage_lag1,
        coalesce(efficiency_lag1, avg(efficiency_lag1) OVER j, 0.0) AS efficiency_lag1
    FROM shifted WINDOW j AS (PARTITION BY job_id)
),
long AS (UNPIVOT filled ON cpu_rate_lag12, canonical_memory_usage_lag12, assigned_memory_usage_lag12, unmapped_page_cache_lag12, total_page_cache_lag12, maximum_memory_usage_lag12, disk_io_time_lag12, local_disk_space_usage_lag12, maximum_cpu_rate_lag12, maximum_disk_io_time_lag12, cycles_per_instruction_lag12, memory_accesses_per_instruction_lag12, cpu_ratio_usage_lag12, memory_ratio_usage_lag12, disk_ratio_usage_lag12, efficiency_lag12, cpu_rate_lag11, canonical_memory_usage_lag11, assigned_memory_usage_lag11, unmapped_page_cache_lag11, total_page_cache_lag11, maximum_memory_usage_lag11, disk_io_time_lag11, local_disk_space_usage_lag11, maximum_cpu_rate_lag11, maximum_disk_io_time_lag11, cycles_per_instruction_lag11, memory_accesses_per_instruction_lag11, cpu_ratio_usage_lag11, memory_ratio_usage_lag11, disk_ratio_usage_lag11, efficiency_lag11, cpu_rate_lag10, canonical_memory_usage_lag10, assigned_memory_usage_lag10, unmapped_page_cache_lag10, total_page_cache_lag10, maximum_memory_usage_lag10, disk_io_time_lag10, local_disk_space_usage_lag10, maximum_cpu_rate_lag10, maximum_disk_io_time_lag10, cycles_per_instruction_lag10, memory_accesses_per_instruction_lag10, cpu_ratio_usage_lag10, memory_ratio_usage_lag10, disk_ratio_usage_lag10, efficiency_lag10, cpu_rate_lag9, canonical_memory_usage_lag9, assigned_memory_usage_lag9, unmapped_page_cache_lag9, total_page_cache_lag9, maximum_memory_usage_lag9, disk_io_time_lag9, local_disk_space_usage_lag9, maximum_cpu_rate_lag9, maximum_disk_io_time_lag9, cycles_per_instruction_lag9, memory_accesses_per_instruction_lag9, cpu_ratio_usage_lag9, memory_ratio_usage_lag9, disk_ratio_usage_lag9, efficiency_lag9, cpu_rate_lag8, canonical_memory_usage_lag8, assigned_memory_usage_lag8, unmapped_page_cache_lag8, total_page_cache_lag8, maximum_memory_usage_lag8, disk_io_time_lag8, local_disk_space_usage_lag8, maximum_cpu_rate_lag8, maximum_disk_io_time_lag8, cycles_per_instruction_lag8, memory_accesses_per_instruction_lag8, cpu_ratio_usage_lag8, memory_ratio_usage_lag8, disk_ratio_usage_lag8, efficiency_lag8, cpu_rate_lag7, canonical_memory_usage_lag7, assigned_memory_usage_lag7, unmapped_page_cache_lag7, total_page_cache_lag7, maximum_memory_usage_lag7, disk_io_time_lag7, local_disk_space_usage_lag7, maximum_cpu_rate_lag7, maximum_disk_io_time_lag7, cycles_per_instruction_lag7, memory_accesses_per_instruction_lag7, cpu_ratio_usage_lag7, memory_ratio_usage_lag7, disk_ratio_usage_lag7, efficiency_lag7, cpu_rate_lag6, canonical_memory_usage_lag6, assigned_memory_usage_lag6, unmapped_page_cache_lag6, total_page_cache_lag6, maximum_memory_usage_lag6, disk_io_time_lag6, local_disk_space_usage_lag6, maximum_cpu_rate_lag6, maximum_disk_io_time_lag6, cycles_per_instruction_lag6, memory_accesses_per_instruction_lag6, cpu_ratio_usage_lag6, memory_ratio_usage_lag6, disk_ratio_usage_lag6, efficiency_lag6, cpu_rate_lag5, canonical_memory_usage_lag5, assigned_memory_usage_lag5, unmapped_page_cache_lag5, total_page_cache_lag5, maximum_memory_usage_lag5, disk_io_time_lag5, local_disk_space_usage_lag5, maximum_cpu_rate_lag5, maximum_disk_io_time_lag5, cycles_per_instruction_lag5, memory_accesses_per_instruction_lag5, cpu_ratio_usage_lag5, memory_ratio_usage_lag5, disk_ratio_usage_lag5, efficiency_lag5, cpu_rate_lag4, canonical_memory_usage_lag4, assigned_memory_usage_lag4, unmapped_page_cache_lag4, total_page_cache_lag4, maximum_memory_usage_lag4, disk_io_time_lag4, local_disk_space_usage_lag4, maximum_cpu_rate_lag4, maximum_disk_io_time_lag4, cycles_per_instruction_lag4, memory_accesses_per_instruction_lag4, cpu_ratio_usage_lag4, memory_ratio_usage_lag4, disk_ratio_usage_lag4, efficiency_lag4, cpu_rate_lag3, canonical_memory_usage_lag3, assigned_memory_usage_lag3, unmapped_page_cache_lag3, total_page_cache_lag3, maximum_memory_usage_lag3, disk_io_time_lag3, local_disk_space_usage_lag3, maximum_cpu_rate_lag3, maximum_disk_io_time_lag3, cycles_per_instruction_lag3, memory_accesses_per_instruction_lag3, cpu_ratio_usage_lag3, memory_ratio_usage_lag3, disk_ratio_usage_lag3, efficiency_lag3, cpu_rate_lag2, canonical_memory_usage_lag2, assigned_memory_usage_lag2, unmapped_page_cache_lag2, total_page_cache_lag2, maximum_memory_usage_lag2, disk_io_time_lag2, local_disk_space_usage_lag2, maximum_cpu_rate_lag2, maximum_disk_io_time_lag2, cycles_per_instruction_lag2, memory_accesses_per_instruction_lag2, cpu_ratio_usage_lag2, memory_ratio_usage_lag2, disk_ratio_usage_lag2, efficiency_lag2, cpu_rate_lag1, canonical_memory_usage_lag1, assigned_memory_usage_lag1, unmapped_page_cache_lag1, total_page_cache_lag1, maximum_memory_usage_lag1, disk_io_time_lag1, local_disk_space_usage_lag1, maximum_cpu_rate_lag1, maximum_disk_io_time_lag1, cycles_per_instruction_lag1, memory_accesses_per_instruction_lag1, cpu_ratio_usage_lag1, memory_ratio_usage_lag1, disk_ratio_usage_lag1, efficiency_lag1 INTO NAME name VALUE value),
set_cols AS (SELECT set_name, list(column_name ORDER BY position) AS measures FROM feature_sets WHERE role IN ('feature', 'target') GROUP BY set_name),
models AS (
    SELECT m.*, (SELECT list(c || '_lag' || k) FROM unnest(s.measures) t(c), range(1, m.lookback + 1) r(k)
        WHERE m.target_as_input OR c <> 'efficiency') AS frame_names
    FROM linear_models m LEFT JOIN set_cols s ON s.set_name = m.feature_set
),
valid AS (
    SELECT * FROM models WHERE frame_names IS NOT NULL AND len(weights) = len(feature_names)
      AND len(list_filter(feature_names, lambda n: NOT list_contains(frame_names, n))) = 0
),
terms AS (SELECT model_id, job_id AS model_job, horizon, intercept, unnest(feature_names) AS name, unnest(weights) AS w FROM valid),
jobs AS (SELECT DISTINCT job_id FROM filled),
targets AS (SELECT DISTINCT v.model_id, j.job_id, v.horizon, v.intercept FROM valid v JOIN jobs j ON v.job_id IS NULL OR v.job_id = j.job_id),
dots AS (
    SELECT t.model_id, l.job_id, l.end_time, sum(t.w * l.value) AS dot
    FROM terms t JOIN long l ON l.name = t.name AND (t.model_job IS NULL OR t.model_job = l.job_id)
    GROUP BY t.model_id, l.job_id, l.end_time
),
scored AS (
    SELECT g.model_id, f.job_id, f.end_time, g.horizon, fut.efficiency AS y, g.intercept + coalesce(d.dot, 0) AS yhat
    FROM targets g JOIN filled f ON f.job_id = g.job_id
    LEFT JOIN dots d ON d.model_id = g.model_id AND d.job_id = f.job_id AND d.end_time = f.end_time
    LEFT JOIN filled fut ON fut.job_id = f.job_id AND fut.step = f.step + g.horizon
)
