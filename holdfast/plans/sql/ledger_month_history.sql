-- Per assignment month: subscribers first seen, first control, still present on 2026-02-01 and still control.
WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY subs_id ORDER BY assignment_dt, created_at, experiment_group) AS first_rn,
    row_number() OVER (PARTITION BY subs_id ORDER BY assignment_dt DESC, created_at DESC, experiment_group) AS last_rn
  FROM holdout_ledger
),
subs AS (
  SELECT f.subs_id, f.assignment_dt, f.experiment_group = 'control' AS was, l.experiment_group = 'control' AS still,
         f.subs_id IN (SELECT subs_id FROM subscriber_month WHERE dt = DATE '2026-02-01') AS here
  FROM ranked f JOIN ranked l ON l.subs_id = f.subs_id AND l.last_rn = 1 WHERE f.first_rn = 1
)
SELECT m.assignment_dt, count(s.subs_id) AS first_seen_subs, count(*) FILTER (was) AS first_control_subs,
       count(*) FILTER (here) AS still_present_subs, count(*) FILTER (was AND here AND still) AS still_control_subs
FROM (SELECT DISTINCT assignment_dt FROM holdout_ledger) m LEFT JOIN subs s ON s.assignment_dt = m.assignment_dt
GROUP BY m.assignment_dt
