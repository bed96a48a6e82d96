-- uses: group_figures
SELECT * FROM group_figures
WHERE visual = 'cards'
      AND measure IN ('customers', 'repurchase_rate', 'revenue', 'revenue_at_risk', 'revenue_per_customer')
   OR (visual, measure) IN (('frequency', 'customers'), ('experience', 'avg_score'),
                            ('quarter', 'revenue_at_risk'), ('customer_type', 'revenue_per_customer'))
