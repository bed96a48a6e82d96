-- uses: group_figures
SELECT *, CASE WHEN visual NOT IN ('delivery_status', 'score') THEN NULL
               WHEN label IN ('Atrasado', '1', '2') THEN 'red'
               WHEN label IN ('No prazo', '4', '5') THEN 'green'
               ELSE 'grey' END AS colour
FROM group_figures
WHERE visual = 'cards' AND measure IN ('avg_score', 'bad_review_rate', 'promoter_rate', 'reviews')
   OR visual IN ('delivery_status', 'category') AND measure = 'avg_score'
   OR visual = 'score' AND measure = 'orders'
   OR visual IN ('payment_type', 'delay_band') AND measure = 'bad_review_rate'
