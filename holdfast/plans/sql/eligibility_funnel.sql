-- Ids left after each eligibility rule for February 2026, rules applied cumulatively per row.
WITH r AS (
  SELECT s.subscription_id AS id,
         (s.subs_termination_time IS NOT NULL AND s.subs_termination_time >= TIMESTAMPTZ '2026-02-02 00:00:00+00') AS live,
         coalesce(o.operator, 'home') <> 'lowcost' AS op_ok,
         (s.subs_category IS NOT NULL AND NOT lower(s.subs_category) LIKE '%employee%' AND NOT lower(s.subs_category) LIKE '%test%') AS cat_ok
  FROM subs_state s LEFT JOIN msisdn_operator o ON s.subs_msisdn = o.msisdn
  WHERE s.eff_dt = DATE '2026-02-28'
), per_id AS (
  SELECT id,
         max(CAST(live AS INT)) AS live,
         max(CAST(live AND op_ok AS INT)) AS operator,
         max(CAST(live AND op_ok AND coalesce(cat_ok, false) AS INT)) AS category
  FROM r GROUP BY id
), holders AS (
  SELECT DISTINCT subscription_id AS id FROM subs_packs
  WHERE package_code = 'M2M'
    AND (subspack_deactivated_at IS NULL OR subspack_deactivated_at > TIMESTAMPTZ '2026-02-28 00:00:00+00')
), totals AS (
  SELECT count(*) AS loaded, sum(live) AS live, sum(operator) AS operator, sum(category) AS category,
         sum(CASE WHEN h.id IS NULL THEN category ELSE 0 END) AS m2m
  FROM per_id p LEFT JOIN holders h ON p.id = h.id
), steps AS (
  SELECT 1 AS step_order, 'loaded' AS step, loaded AS remaining FROM totals
  UNION ALL SELECT 2, 'live', live FROM totals
  UNION ALL SELECT 3, 'operator', operator FROM totals
  UNION ALL SELECT 4, 'category', category FROM totals
  UNION ALL SELECT 5, 'm2m', m2m FROM totals
)
SELECT CAST(step_order AS INTEGER) AS step_order, step, CAST(remaining AS BIGINT) AS remaining,
       CAST(coalesce(lag(remaining) OVER (ORDER BY step_order) - remaining, 0) AS BIGINT) AS removed
FROM steps
