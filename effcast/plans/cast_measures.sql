WITH
{{_interval_series}}
SELECT job_id, end_time, assigned_memory_usage::FLOAT AS assigned_memory_usage, unmapped_page_cache::FLOAT AS unmapped_page_cache, maximum_memory_usage::FLOAT AS maximum_memory_usage, disk_io_time::FLOAT AS disk_io_time, local_disk_space_usage::FLOAT AS local_disk_space_usage, memory_accesses_per_instruction::FLOAT AS memory_accesses_per_instruction, memory_ratio_usage::FLOAT AS memory_ratio_usage, disk_ratio_usage::FLOAT AS disk_ratio_usage, efficiency::FLOAT AS efficiency FROM series
