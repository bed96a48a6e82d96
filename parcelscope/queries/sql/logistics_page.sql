-- uses: group_figures
SELECT * FROM group_figures
WHERE visual = 'cards' AND measure IN ('late_rate', 'avg_delay', 'avg_lead_time', 'avg_promised_days')
   OR visual = 'delay_band' AND measure = 'avg_score'
   OR visual = 'delivery_status'
      AND measure IN ('avg_ticket', 'avg_freight', 'avg_items', 'avg_installments', 'avg_lead_time')
   OR visual IN ('weekday', 'seller_profile') AND measure = 'late_rate'
   OR visual = 'customer_state' AND measure IN ('avg_freight', 'avg_lead_time', 'orders')
