-- Month-end state rows of February 2026 whose subscription had not ended by 1 February (UTC).
SELECT subscription_id, eff_dt, subs_termination_time, subs_msisdn, subs_category
FROM subs_state
WHERE eff_dt = DATE '2026-02-28'
  AND subs_termination_time IS NOT NULL
  AND subs_termination_time >= TIMESTAMPTZ '2026-02-02 00:00:00+00'
