-- Month-end subscriptions holding no active M2M package.
SELECT DISTINCT s.subscription_id
FROM subs_state s
WHERE s.eff_dt = DATE '2026-02-28'
  AND s.subscription_id NOT IN (
    SELECT subscription_id FROM subs_packs
    WHERE package_code = 'M2M'
      AND (subspack_deactivated_at IS NULL OR subspack_deactivated_at > TIMESTAMPTZ '2026-02-28 00:00:00+00')
  )
