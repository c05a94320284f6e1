-- Eligible February 2026 snapshot rows with the customer-level filter, repeats kept.
WITH eligible AS (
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
ext AS (
  SELECT * FROM subscriber_month
  WHERE dt = DATE '2026-02-01' AND cust_level IS NOT NULL AND cust_level NOT IN ('employee', 'TEST')
    AND subs_id IN (SELECT subs_id FROM eligible)
)
SELECT * FROM ext
