-- Newest ledger row per subscriber on or before 2026-02-01.
SELECT subs_id, experiment_group, is_control, assignment_dt, first_seen_dt, split_hash, control_pct, salt,
       assignment_version, created_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY subs_id
    ORDER BY assignment_dt DESC, created_at DESC, experiment_group ASC, split_hash ASC) AS rn
  FROM holdout_ledger WHERE assignment_dt <= DATE '2026-02-01'
) WHERE rn = 1
