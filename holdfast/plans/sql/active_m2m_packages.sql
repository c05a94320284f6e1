-- Subscriptions with an M2M package not deactivated by 2026-02-28 00:00 UTC.
SELECT DISTINCT subscription_id
FROM subs_packs
WHERE package_code = 'M2M'
  AND (subspack_deactivated_at IS NULL OR subspack_deactivated_at > TIMESTAMPTZ '2026-02-28 00:00:00+00')
