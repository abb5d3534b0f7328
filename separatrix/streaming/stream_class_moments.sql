-- Class statistics of each cohort, over the whole table at once.
SELECT cohort_id, label, count(*) AS n_rows,
    n_rows / sum(n_rows) OVER (PARTITION BY cohort_id) AS prior,
    avg(x1) AS mean_x1, avg(x2) AS mean_x2,
    var_samp(x1) AS var_x1, var_samp(x2) AS var_x2, covar_samp(x1, x2) AS cov_x1_x2
FROM observations
WHERE isfinite(x1) AND isfinite(x2) AND label IN (0, 1)
GROUP BY cohort_id, label
