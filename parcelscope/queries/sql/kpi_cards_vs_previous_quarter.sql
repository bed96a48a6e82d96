-- uses: fact_orders dim_date
WITH selections(selection, first_day, last_day, states) AS (
    VALUES ('all', DATE '0001-01-01', DATE '9999-12-31', NULL), ('year_2018', '2018-01-01', '2018-12-31', NULL),
           ('first_quarter', '2017-01-01', '2017-03-31', NULL), ('end_of_may', '2018-05-29', '2018-05-31', NULL),
           ('sp_rj', '2018-02-10', '2018-06-30', ['SP', 'RJ'])
),
days AS (
    SELECT selection, data, (data - INTERVAL 3 MONTH)::DATE AS back, data BETWEEN first_day AND last_day AS chosen,
           bool_and(chosen) OVER (PARTITION BY selection, ano_mes) AS whole_month
    FROM selections, dim_date
),
periods AS (
    SELECT selection, 'now' AS period, data AS day FROM days WHERE chosen
    UNION SELECT selection, 'before', back FROM days WHERE chosen
    UNION SELECT selection, 'before', unnest(generate_series(date_trunc('month', back), last_day(back), INTERVAL 1 DAY))::DATE
          FROM days WHERE whole_month
),
figures AS (
    SELECT selection, period,
           [count(*), avg(flag_atraso), avg(review_score), avg(lead_time_dias), avg(flag_review_ruim)] AS cards
    FROM periods JOIN selections USING (selection) JOIN fact_orders ON purchase_ts::DATE = day
    WHERE states IS NULL OR list_contains(states, uf_cliente)
    GROUP BY ALL
),
cards AS (
    SELECT s.selection, unnest(['orders', 'late_rate', 'avg_score', 'avg_lead_time', 'bad_review_rate']) AS measure,
           unnest(coalesce(n.cards, [0])) AS value, unnest(coalesce(b.cards, [0])) AS previous
    FROM selections s
    LEFT JOIN figures n ON n.selection = s.selection AND n.period = 'now'
    LEFT JOIN figures b ON b.selection = s.selection AND b.period = 'before'
)
SELECT *, value - previous AS change, (value - previous) / nullif(previous, 0) AS relative_change,
       ['green', 'amber', 'red'][CASE measure WHEN 'late_rate' THEN 1 + (value > 0.08)::INT + (value > 0.12)::INT
                                              WHEN 'bad_review_rate' THEN 1 + (value > 0.25)::INT + (value > 0.30)::INT
                                              WHEN 'avg_score' THEN 1 + (value < 4.2)::INT + (value < 3.8)::INT END] AS status
FROM cards
