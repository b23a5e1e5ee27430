SELECT sum(tip_amt) AS total_tip FROM ({{api_trips}})
