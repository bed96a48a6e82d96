-- uses: whole_day_delay
WITH exact AS (
    SELECT count(*) AS n, avg(atraso_dias) AS mean_days, stddev_samp(atraso_dias) AS std_days,
           min(atraso_dias) AS min_days, quantile_cont(atraso_dias, 0.25) AS q1_days,
           quantile_cont(atraso_dias, 0.5) AS median_days, quantile_cont(atraso_dias, 0.75) AS q3_days,
           max(atraso_dias) AS max_days
    FROM whole_day_delay
    WHERE flag_atraso = 1
)
SELECT n, round_even(round(CAST(COLUMNS('_days$') AS DOUBLE) * 10, 9), 0) / 10 FROM exact
