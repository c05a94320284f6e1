-- Fifty equal-width bins of each balance feature clipped to its 1st and 99th percentiles.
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
),
long_num AS (
  SELECT * FROM (SELECT CASE WHEN lower(CAST(revenue_total_interconnect AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(revenue_total_interconnect AS DOUBLE) END AS revenue_total_interconnect,
         CASE WHEN lower(CAST(revenue_total AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(revenue_total AS DOUBLE) END AS revenue_total,
         CASE WHEN lower(CAST(total_recharge AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(total_recharge AS DOUBLE) END AS total_recharge,
         CASE WHEN lower(CAST(balance_end AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(balance_end AS DOUBLE) END AS balance_end,
         CASE WHEN lower(CAST(usage_internet AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(usage_internet AS DOUBLE) END AS usage_internet,
         CASE WHEN lower(CAST(total_mou AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(total_mou AS DOUBLE) END AS total_mou,
         CASE WHEN lower(CAST(lifetime_total AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(lifetime_total AS DOUBLE) END AS lifetime_total,
         CASE WHEN lower(CAST(days_without_payment AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(days_without_payment AS DOUBLE) END AS days_without_payment FROM ext) UNPIVOT INCLUDE NULLS (value FOR feature IN (revenue_total_interconnect, revenue_total, total_recharge, balance_end, usage_internet, total_mou, lifetime_total, days_without_payment))
),
vals AS (SELECT * FROM long_num WHERE value IS NOT NULL),
bounds AS (
  SELECT feature, quantile_cont(value, 0.01) AS lo, quantile_cont(value, 0.99) AS hi FROM vals GROUP BY feature
),
binned AS (
  SELECT b.feature,
         CASE WHEN b.hi = b.lo THEN 1
              ELSE least(CAST(floor((least(greatest(v.value, b.lo), b.hi) - b.lo) / ((b.hi - b.lo) / 50)) AS INTEGER) + 1, 50) END AS bin
  FROM vals v JOIN bounds b ON v.feature = b.feature
),
counts AS (SELECT feature, bin, count(*) AS cnt FROM binned GROUP BY 1, 2),
grid AS (
  SELECT feature, lo, hi, CASE WHEN hi = lo THEN 1 ELSE 50 END AS nb, unnest(range(1, CASE WHEN hi = lo THEN 1 ELSE 50 END + 1)) AS bin
  FROM bounds
)
SELECT g.feature, CAST(g.bin AS INTEGER) AS bin,
       g.lo + (g.bin - 1) * ((g.hi - g.lo) / g.nb) AS lower,
       CASE WHEN g.bin = g.nb THEN g.hi ELSE g.lo + g.bin * ((g.hi - g.lo) / g.nb) END AS upper,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counts c ON g.feature = c.feature AND g.bin = c.bin
