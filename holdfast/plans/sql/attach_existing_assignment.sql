-- Every February snapshot row with its subscriber's latest earlier assignment.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY subs_id ORDER BY assignment_dt DESC, created_at DESC, experiment_group ASC, split_hash ASC) AS rn
    FROM holdout_ledger WHERE assignment_dt <= DATE '2026-02-01'
  ) WHERE rn = 1
)
SELECT m.subs_id, l.experiment_group AS existing_experiment_group, l.is_control AS existing_is_control,
       l.assignment_dt AS existing_assignment_dt, l.split_hash AS existing_split_hash
FROM subscriber_month m LEFT JOIN latest l ON m.subs_id = l.subs_id
WHERE m.dt = DATE '2026-02-01'
