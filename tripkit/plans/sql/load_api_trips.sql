SELECT * FROM ({{api_trips}})
