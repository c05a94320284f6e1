-- Subscriber ids with more than one February 2026 snapshot row.
SELECT subs_id, count(*) AS n_rows FROM subscriber_month
WHERE dt = DATE '2026-02-01' GROUP BY subs_id HAVING count(*) > 1
