-- Audience subscribers by role; rows by number only count for the one live subscription with that number.
WITH live AS (
  SELECT * FROM subs_state
  WHERE eff_dt = DATE '2026-02-28' AND subs_termination_time >= TIMESTAMPTZ '2026-02-02 00:00:00+00'
),
owners AS (
  SELECT subs_msisdn, min(subscription_id) AS owner FROM live
  WHERE subs_msisdn IS NOT NULL GROUP BY subs_msisdn HAVING count(DISTINCT subscription_id) = 1
),
found AS (
  SELECT campaign_id, subs_id, 'id' AS matched_by FROM campaign_audience WHERE subs_id IS NOT NULL
  UNION ALL
  SELECT a.campaign_id, o.owner, 'number' FROM campaign_audience a JOIN owners o ON o.subs_msisdn = a.ctn WHERE a.subs_id IS NULL
),
eligible AS (
SELECT DISTINCT CAST(s.subscription_id AS BIGINT) AS subs_id
FROM subs_state s
LEFT JOIN msisdn_operator o ON s.subs_msisdn = o.msisdn
WHERE s.eff_dt = DATE '2026-02-28'
  AND s.subs_termination_time IS NOT NULL
  AND s.subs_termination_time >= TIMESTAMPTZ '2026-02-02 00:00:00+00'
  AND coalesce(o.operator, 'home') <> 'lowcost'
  AND s.subs_category IS NOT NULL
  AND NOT (lower(s.subs_category) LIKE '%employee%')
  AND NOT (lower(s.subs_category) LIKE '%test%')
  AND s.subscription_id NOT IN (
    SELECT subscription_id FROM subs_packs
    WHERE package_code = 'M2M'
      AND (subspack_deactivated_at IS NULL OR subspack_deactivated_at > TIMESTAMPTZ '2026-02-28 00:00:00+00')
  )
),
members AS (
  SELECT subs_id FROM (
    SELECT *, row_number() OVER (
      PARTITION BY subs_id ORDER BY assignment_dt DESC, created_at DESC, experiment_group ASC, split_hash ASC) AS rn
    FROM holdout_ledger
  ) WHERE rn = 1 AND experiment_group = 'control'
)
SELECT f.campaign_id, f.subs_id,
       CASE WHEN f.subs_id NOT IN (SELECT subs_id FROM eligible) THEN 'ineligible'
            WHEN f.subs_id IN (SELECT subs_id FROM members) THEN 'control' ELSE 'contact' END AS role,
       (SELECT min(l.subs_msisdn) FROM live l WHERE l.subscription_id = f.subs_id) AS current_ctn,
       min(f.matched_by) AS matched_by
FROM found f GROUP BY f.campaign_id, f.subs_id
