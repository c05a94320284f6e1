-- Per campaign: distinct audience ids, control members among them, and their share.
WITH members AS (
  SELECT subs_id FROM (
    SELECT *, row_number() OVER (
      PARTITION BY subs_id ORDER BY assignment_dt DESC, created_at DESC, experiment_group ASC, split_hash ASC) AS rn
    FROM holdout_ledger
  ) WHERE rn = 1 AND experiment_group = 'control'
), pairs AS (
  SELECT DISTINCT campaign_id, subs_id FROM campaign_audience
)
SELECT p.campaign_id,
       CAST(count(p.subs_id) AS BIGINT) AS audience_subs,
       CAST(count(m.subs_id) AS BIGINT) AS control_subs,
       CASE WHEN count(p.subs_id) = 0 THEN NULL ELSE count(m.subs_id) / count(p.subs_id) END AS leak_share
FROM pairs p LEFT JOIN members m ON p.subs_id = m.subs_id
GROUP BY p.campaign_id
