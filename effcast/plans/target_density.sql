WITH
{{_interval_series}},
vals AS (SELECT job_id, efficiency AS v FROM series WHERE efficiency IS NOT NULL),
stats AS (
    SELECT job_id, count(*) AS n, stddev_samp(v) * pow(count(*)::DOUBLE, -0.2) AS h, min(v) AS lo_v, max(v) AS hi_v
    FROM vals GROUP BY job_id HAVING count(*) >= 2 AND stddev_samp(v) > 0),
grid AS (
    SELECT job_id, n, h, i::INT AS grid_index, (lo_v - 3 * h) + i * ((hi_v + 3 * h) - (lo_v - 3 * h)) / 199 AS x
    FROM stats, range(200) t(i))
SELECT g.job_id, g.grid_index, g.x, sum(exp(-pow((g.x - v.v) / g.h, 2) / 2) / (g.n * g.h * sqrt(2 * pi()))) AS density
FROM grid g JOIN vals v USING (job_id) GROUP BY g.job_id, g.grid_index, g.x
