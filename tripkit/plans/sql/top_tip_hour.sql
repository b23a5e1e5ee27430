SELECT * FROM ({{hourly_tip_totals}}) WHERE total_tip_amount IS NOT NULL
ORDER BY total_tip_amount DESC, window_start LIMIT 1
