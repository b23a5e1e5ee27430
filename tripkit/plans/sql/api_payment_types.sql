SELECT DISTINCT payment_type FROM ({{api_trips}})
