-- Subscribers whose newest ledger row is control.
SELECT subs_id, assignment_dt, first_seen_dt, split_hash FROM (
  SELECT *, row_number() OVER (
    PARTITION BY subs_id ORDER BY assignment_dt DESC, created_at DESC, experiment_group ASC, split_hash ASC) AS rn
  FROM holdout_ledger
) WHERE rn = 1 AND experiment_group = 'control'
