-- Type, percent missing, distinct values and constancy of each extract column.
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
  SELECT * FROM (SELECT CAST(dt AS VARCHAR) AS dt,
         CAST(subs_id AS VARCHAR) AS subs_id,
         CAST(ctn AS VARCHAR) AS ctn,
         CAST(cust_level AS VARCHAR) AS cust_level,
         CAST(status AS VARCHAR) AS status,
         CAST(region AS VARCHAR) AS region,
         CAST(region_cell AS VARCHAR) AS region_cell,
         CAST(price_plan AS VARCHAR) AS price_plan,
         CAST(price_plan_label AS VARCHAR) AS price_plan_label,
         CAST(periodicity AS VARCHAR) AS periodicity,
         CASE WHEN lower(CAST(subscription_fee AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(subscription_fee AS VARCHAR) END AS subscription_fee,
         CAST(price_change_date AS VARCHAR) AS price_change_date,
         CAST(act_date AS VARCHAR) AS act_date,
         CAST(date_inactive AS VARCHAR) AS date_inactive,
         CAST(date_lad AS VARCHAR) AS date_lad,
         CAST(date_abonka AS VARCHAR) AS date_abonka,
         CAST(date_contract AS VARCHAR) AS date_contract,
         CASE WHEN lower(CAST(balance_end AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(balance_end AS VARCHAR) END AS balance_end,
         CAST(tranz_flag AS VARCHAR) AS tranz_flag,
         CAST(days_without_payment AS VARCHAR) AS days_without_payment,
         CASE WHEN lower(CAST(total_recharge AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(total_recharge AS VARCHAR) END AS total_recharge,
         CAST(count_recharge AS VARCHAR) AS count_recharge,
         CAST(flag_4g AS VARCHAR) AS flag_4g,
         CAST(usage_num_out AS VARCHAR) AS usage_num_out,
         CASE WHEN lower(CAST(usage_internet AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(usage_internet AS VARCHAR) END AS usage_internet,
         CASE WHEN lower(CAST(usage_internet_lte AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(usage_internet_lte AS VARCHAR) END AS usage_internet_lte,
         CASE WHEN lower(CAST(total_mou AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(total_mou AS VARCHAR) END AS total_mou,
         CAST(count_sms AS VARCHAR) AS count_sms,
         CASE WHEN lower(CAST(revenue_voice AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(revenue_voice AS VARCHAR) END AS revenue_voice,
         CASE WHEN lower(CAST(revenue_internet_pak AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(revenue_internet_pak AS VARCHAR) END AS revenue_internet_pak,
         CASE WHEN lower(CAST(revenue_roaming AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(revenue_roaming AS VARCHAR) END AS revenue_roaming,
         CASE WHEN lower(CAST(revenue_total_interconnect AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(revenue_total_interconnect AS VARCHAR) END AS revenue_total_interconnect,
         CASE WHEN lower(CAST(revenue_total AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(revenue_total AS VARCHAR) END AS revenue_total,
         CASE WHEN lower(CAST(gm AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(gm AS VARCHAR) END AS gm,
         CAST(active_ind AS VARCHAR) AS active_ind,
         CAST(flag_abonka AS VARCHAR) AS flag_abonka,
         CAST(first_sim AS VARCHAR) AS first_sim,
         CAST(app_user AS VARCHAR) AS app_user,
         CAST(balance_user AS VARCHAR) AS balance_user,
         CAST(multiplay AS VARCHAR) AS multiplay,
         CAST(lifetime_total AS VARCHAR) AS lifetime_total,
         CAST(m2m_flag AS VARCHAR) AS m2m_flag,
         CAST(gender AS VARCHAR) AS gender,
         CAST(age AS VARCHAR) AS age,
         CAST(imei AS VARCHAR) AS imei,
         CAST(tac AS VARCHAR) AS tac,
         CAST(dev_type AS VARCHAR) AS dev_type,
         CAST(os_name AS VARCHAR) AS os_name,
         CAST(ivr_lang AS VARCHAR) AS ivr_lang FROM ext) UNPIVOT INCLUDE NULLS (value FOR feature IN (dt, subs_id, ctn, cust_level, status, region, region_cell, price_plan, price_plan_label, periodicity, subscription_fee, price_change_date, act_date, date_inactive, date_lad, date_abonka, date_contract, balance_end, tranz_flag, days_without_payment, total_recharge, count_recharge, flag_4g, usage_num_out, usage_internet, usage_internet_lte, total_mou, count_sms, revenue_voice, revenue_internet_pak, revenue_roaming, revenue_total_interconnect, revenue_total, gm, active_ind, flag_abonka, first_sim, app_user, balance_user, multiplay, lifetime_total, m2m_flag, gender, age, imei, tac, dev_type, os_name, ivr_lang))
),
types(feature, dtype) AS (VALUES ('dt', 'date'), ('subs_id', 'bigint'), ('ctn', 'string'), ('cust_level', 'string'), ('status', 'string'), ('region', 'string'), ('region_cell', 'string'), ('price_plan', 'string'), ('price_plan_label', 'string'), ('periodicity', 'string'), ('subscription_fee', 'float'), ('price_change_date', 'timestamp'), ('act_date', 'timestamp'), ('date_inactive', 'date'), ('date_lad', 'date'), ('date_abonka', 'timestamp'), ('date_contract', 'timestamp'), ('balance_end', 'double'), ('tranz_flag', 'smallint'), ('days_without_payment', 'bigint'), ('total_recharge', 'double'), ('count_recharge', 'bigint'), ('flag_4g', 'smallint'), ('usage_num_out', 'bigint'), ('usage_internet', 'double'), ('usage_internet_lte', 'double'), ('total_mou', 'double'), ('count_sms', 'bigint'), ('revenue_voice', 'double'), ('revenue_internet_pak', 'double'), ('revenue_roaming', 'double'), ('revenue_total_interconnect', 'double'), ('revenue_total', 'double'), ('gm', 'double'), ('active_ind', 'smallint'), ('flag_abonka', 'smallint'), ('first_sim', 'smallint'), ('app_user', 'smallint'), ('balance_user', 'smallint'), ('multiplay', 'smallint'), ('lifetime_total', 'int'), ('m2m_flag', 'smallint'), ('gender', 'string'), ('age', 'string'), ('imei', 'string'), ('tac', 'string'), ('dev_type', 'string'), ('os_name', 'string'), ('ivr_lang', 'string'))
SELECT t.feature, t.dtype, 100.0 * count_if(l.value IS NULL) / count(*) AS missing_pct,
       count(DISTINCT l.value) AS unique_values, count(DISTINCT l.value) <= 1 AS is_constant
FROM long_text l JOIN types t ON l.feature = t.feature
GROUP BY t.feature, t.dtype
