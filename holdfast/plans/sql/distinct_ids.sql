-- Distinct subscriber ids in the February 2026 snapshot.
SELECT DISTINCT subs_id FROM subscriber_month WHERE dt = DATE '2026-02-01'
