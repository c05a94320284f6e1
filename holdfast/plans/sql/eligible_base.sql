-- February 2026 snapshot rows without staff or test customer levels (exact match).
SELECT * FROM subscriber_month
WHERE dt = DATE '2026-02-01' AND cust_level IS NOT NULL AND cust_level NOT IN ('employee', 'TEST')
