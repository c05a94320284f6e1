-- Summary statistics of every extract column: counts and mode for text, moments and quartiles for numbers.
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
nl AS (SELECT * FROM (SELECT CASE WHEN lower(CAST(subs_id AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(subs_id AS DOUBLE) END AS subs_id,
         CASE WHEN lower(CAST(subscription_fee AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(subscription_fee AS DOUBLE) END AS subscription_fee,
         CASE WHEN lower(CAST(price_change_date AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(price_change_date AS DOUBLE) END AS price_change_date,
         CASE WHEN lower(CAST(act_date AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(act_date AS DOUBLE) END AS act_date,
         CASE WHEN lower(CAST(date_inactive AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(date_inactive AS DOUBLE) END AS date_inactive,
         CASE WHEN lower(CAST(date_lad AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(date_lad AS DOUBLE) END AS date_lad,
         CASE WHEN lower(CAST(date_abonka AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(date_abonka AS DOUBLE) END AS date_abonka,
         CASE WHEN lower(CAST(date_contract AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(date_contract AS DOUBLE) END AS date_contract,
         CASE WHEN lower(CAST(balance_end AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(balance_end AS DOUBLE) END AS balance_end,
         CASE WHEN lower(CAST(tranz_flag AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(tranz_flag AS DOUBLE) END AS tranz_flag,
         CASE WHEN lower(CAST(days_without_payment AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(days_without_payment AS DOUBLE) END AS days_without_payment,
         CASE WHEN lower(CAST(total_recharge AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(total_recharge AS DOUBLE) END AS total_recharge,
         CASE WHEN lower(CAST(count_recharge AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(count_recharge AS DOUBLE) END AS count_recharge,
         CASE WHEN lower(CAST(flag_4g AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(flag_4g AS DOUBLE) END AS flag_4g,
         CASE WHEN lower(CAST(usage_num_out AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(usage_num_out AS DOUBLE) END AS usage_num_out,
         CASE WHEN lower(CAST(usage_internet AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(usage_internet AS DOUBLE) END AS usage_internet,
         CASE WHEN lower(CAST(usage_internet_lte AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(usage_internet_lte AS DOUBLE) END AS usage_internet_lte,
         CASE WHEN lower(CAST(total_mou AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(total_mou AS DOUBLE) END AS total_mou,
         CASE WHEN lower(CAST(count_sms AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(count_sms AS DOUBLE) END AS count_sms,
         CASE WHEN lower(CAST(revenue_voice AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(revenue_voice AS DOUBLE) END AS revenue_voice,
         CASE WHEN lower(CAST(revenue_internet_pak AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(revenue_internet_pak AS DOUBLE) END AS revenue_internet_pak,
         CASE WHEN lower(CAST(revenue_roaming AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(revenue_roaming AS DOUBLE) END AS revenue_roaming,
         CASE WHEN lower(CAST(revenue_total_interconnect AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(revenue_total_interconnect AS DOUBLE) END AS revenue_total_interconnect,
         CASE WHEN lower(CAST(revenue_total AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(revenue_total AS DOUBLE) END AS revenue_total,
         CASE WHEN lower(CAST(gm AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(gm AS DOUBLE) END AS gm,
         CASE WHEN lower(CAST(active_ind AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(active_ind AS DOUBLE) END AS active_ind,
         CASE WHEN lower(CAST(flag_abonka AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(flag_abonka AS DOUBLE) END AS flag_abonka,
         CASE WHEN lower(CAST(first_sim AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(first_sim AS DOUBLE) END AS first_sim,
         CASE WHEN lower(CAST(app_user AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(app_user AS DOUBLE) END AS app_user,
         CASE WHEN lower(CAST(balance_user AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(balance_user AS DOUBLE) END AS balance_user,
         CASE WHEN lower(CAST(multiplay AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(multiplay AS DOUBLE) END AS multiplay,
         CASE WHEN lower(CAST(lifetime_total AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(lifetime_total AS DOUBLE) END AS lifetime_total,
         CASE WHEN lower(CAST(m2m_flag AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(m2m_flag AS DOUBLE) END AS m2m_flag FROM ext) UNPIVOT INCLUDE NULLS (value FOR feature IN (subs_id, subscription_fee, price_change_date, act_date, date_inactive, date_lad, date_abonka, date_contract, balance_end, tranz_flag, days_without_payment, total_recharge, count_recharge, flag_4g, usage_num_out, usage_internet, usage_internet_lte, total_mou, count_sms, revenue_voice, revenue_internet_pak, revenue_roaming, revenue_total_interconnect, revenue_total, gm, active_ind, flag_abonka, first_sim, app_user, balance_user, multiplay, lifetime_total, m2m_flag))),
tl AS (SELECT * FROM (SELECT CAST(dt AS VARCHAR) AS dt,
         CAST(ctn AS VARCHAR) AS ctn,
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
         CAST(ivr_lang AS VARCHAR) AS ivr_lang FROM ext) UNPIVOT INCLUDE NULLS (value FOR feature IN (dt, ctn, cust_level, status, region, region_cell, price_plan, price_plan_label, periodicity, gender, age, imei, tac, dev_type, os_name, ivr_lang))),
counts AS (SELECT feature, value, count(*) AS c FROM tl WHERE value IS NOT NULL GROUP BY 1, 2),
tops AS (
  SELECT feature, value, c, row_number() OVER (PARTITION BY feature ORDER BY c DESC, value ASC) AS rk,
         sum(c) OVER (PARTITION BY feature) AS total, count(*) OVER (PARTITION BY feature) AS u
  FROM counts
),
names(feature) AS (VALUES ('dt'), ('ctn'), ('cust_level'), ('status'), ('region'), ('region_cell'), ('price_plan'), ('price_plan_label'), ('periodicity'), ('gender'), ('age'), ('imei'), ('tac'), ('dev_type'), ('os_name'), ('ivr_lang'))
SELECT feature, CAST(count(value) AS BIGINT) AS count, CAST(NULL AS BIGINT) AS unique, CAST(NULL AS VARCHAR) AS top,
       CAST(NULL AS BIGINT) AS freq, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM nl GROUP BY feature
UNION ALL
SELECT n.feature, CAST(coalesce(t.total, 0) AS BIGINT), CAST(coalesce(t.u, 0) AS BIGINT), t.value, CAST(t.c AS BIGINT),
       NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM names n LEFT JOIN (SELECT * FROM tops WHERE rk = 1) t ON n.feature = t.feature
