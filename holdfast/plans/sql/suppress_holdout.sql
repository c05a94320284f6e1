-- Audience rows without current control members; NULL ids stay.
WITH members AS (
  SELECT subs_id FROM (
    SELECT *, row_number() OVER (
      PARTITION BY subs_id ORDER BY assignment_dt DESC, created_at DESC, experiment_group ASC, split_hash ASC) AS rn
    FROM holdout_ledger
  ) WHERE rn = 1 AND experiment_group = 'control'
)
SELECT a.campaign_id, a.subs_id, a.ctn, a.channel, a.added_at
FROM campaign_audience a
WHERE a.subs_id IS NULL OR a.subs_id NOT IN (SELECT subs_id FROM members)
