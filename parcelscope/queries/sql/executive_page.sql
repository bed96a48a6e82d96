-- uses: group_figures
SELECT * FROM group_figures
WHERE visual = 'cards' AND measure IN ('orders', 'late_rate', 'avg_score', 'avg_lead_time', 'bad_review_rate')
   OR visual = 'month' AND measure IN ('orders', 'late_rate')
   OR visual = 'quarter' AND measure IN ('avg_score', 'bad_review_rate')
   OR visual = 'category' AND measure = 'late_rate'
   OR visual = 'score' AND measure = 'orders' AND label IS NOT NULL
