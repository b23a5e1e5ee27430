SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE payment_type = 'Credit') / count(*) END AS credit_pct
FROM ({{api_trips}})
