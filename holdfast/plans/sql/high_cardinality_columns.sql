-- Categorical extract columns with more than 200 distinct values.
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
long_text AS (
  SELECT * FROM (SELECT CAST(ctn AS VARCHAR) AS ctn,
         CAST(cust_level AS VARCHAR) AS cust_level,
         CAST(status AS VARCHAR) AS status,
         CAST(region AS VARCHAR) AS region,
         CAST(region_cell AS VARCHAR) AS region_cell,
         CAST(price_plan AS VARCHAR) AS price_plan,
         CAST(price_plan_label AS VARCHAR) AS price_plan_label,
         CAST(periodicity AS VARCHAR) AS periodicity,
         CAST(gender AS VARCHAR) AS gender,
         CAST(age AS VARCHAR) AS age,
         CAST(imei AS VARCHAR) AS imei,
         CAST(tac AS VARCHAR) AS tac,
         CAST(dev_type AS VARCHAR) AS dev_type,
         CAST(os_name AS VARCHAR) AS os_name,
         CAST(ivr_lang AS VARCHAR) AS ivr_lang FROM ext) UNPIVOT INCLUDE NULLS (value FOR feature IN (ctn, cust_level, status, region, region_cell, price_plan, price_plan_label, periodicity, gender, age, imei, tac, dev_type, os_name, ivr_lang))
)
SELECT feature, count(DISTINCT value) AS unique_values FROM long_text
GROUP BY feature HAVING count(DISTINCT value) > 200
