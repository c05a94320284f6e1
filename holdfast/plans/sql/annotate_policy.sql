-- Column policy with presence, missing percent and distinct values on the design population.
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
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY subs_id ORDER BY dt ASC NULLS LAST, ctn ASC NULLS LAST, cust_level ASC NULLS LAST, status ASC NULLS LAST, region ASC NULLS LAST, region_cell ASC NULLS LAST, price_plan ASC NULLS LAST, price_plan_label ASC NULLS LAST, periodicity ASC NULLS LAST, subscription_fee ASC NULLS LAST, price_change_date ASC NULLS LAST, act_date ASC NULLS LAST, date_inactive ASC NULLS LAST, date_lad ASC NULLS LAST, date_abonka ASC NULLS LAST, date_contract ASC NULLS LAST, balance_end ASC NULLS LAST, tranz_flag ASC NULLS LAST, days_without_payment ASC NULLS LAST, total_recharge ASC NULLS LAST, count_recharge ASC NULLS LAST, flag_4g ASC NULLS LAST, usage_num_out ASC NULLS LAST, usage_internet ASC NULLS LAST, usage_internet_lte ASC NULLS LAST, total_mou ASC NULLS LAST, count_sms ASC NULLS LAST, revenue_voice ASC NULLS LAST, revenue_internet_pak ASC NULLS LAST, revenue_roaming ASC NULLS LAST, revenue_total_interconnect ASC NULLS LAST, revenue_total ASC NULLS LAST, gm ASC NULLS LAST, active_ind ASC NULLS LAST, flag_abonka ASC NULLS LAST, first_sim ASC NULLS LAST, app_user ASC NULLS LAST, balance_user ASC NULLS LAST, multiplay ASC NULLS LAST, lifetime_total ASC NULLS LAST, m2m_flag ASC NULLS LAST, gender ASC NULLS LAST, age ASC NULLS LAST, imei ASC NULLS LAST, tac ASC NULLS LAST, dev_type ASC NULLS LAST, os_name ASC NULLS LAST, ivr_lang ASC NULLS LAST) AS rn FROM ext
  ) WHERE rn = 1
),
arpu_pos AS (
  SELECT subs_id, row_number() OVER (ORDER BY v, subs_id) AS r, count(*) OVER () AS n
  FROM (SELECT subs_id, CASE WHEN lower(CAST(revenue_total_interconnect AS VARCHAR)) = 'nan' THEN NULL ELSE revenue_total_interconnect END AS v FROM dedup) WHERE v > 0
),
arpu_b AS (
  SELECT least(4, count(DISTINCT v)) AS b FROM (SELECT CASE WHEN lower(CAST(revenue_total_interconnect AS VARCHAR)) = 'nan' THEN NULL ELSE revenue_total_interconnect END AS v FROM dedup) WHERE v > 0
),
arpu_band AS (
  SELECT p.subs_id,
         ['ARPU_LOW', 'ARPU_MID', 'ARPU_HIGH', 'ARPU_TOP'][CASE WHEN b.b <= 1 OR p.n <= 1 THEN 1 ELSE greatest(1, CAST(((p.r - 1) * b.b + p.n - 2) // (p.n - 1) AS INTEGER)) END] AS label
  FROM arpu_pos p, arpu_b b
),
traffic_pos AS (
  SELECT subs_id, row_number() OVER (ORDER BY v, subs_id) AS r, count(*) OVER () AS n
  FROM (SELECT subs_id, CASE WHEN lower(CAST(usage_internet AS VARCHAR)) = 'nan' THEN NULL ELSE usage_internet END AS v FROM dedup) WHERE v > 0
),
traffic_b AS (
  SELECT least(4, count(DISTINCT v)) AS b FROM (SELECT CASE WHEN lower(CAST(usage_internet AS VARCHAR)) = 'nan' THEN NULL ELSE usage_internet END AS v FROM dedup) WHERE v > 0
),
traffic_band AS (
  SELECT p.subs_id,
         ['TRAFFIC_LIGHT', 'TRAFFIC_MID', 'TRAFFIC_HEAVY', 'TRAFFIC_TOP'][CASE WHEN b.b <= 1 OR p.n <= 1 THEN 1 ELSE greatest(1, CAST(((p.r - 1) * b.b + p.n - 2) // (p.n - 1) AS INTEGER)) END] AS label
  FROM traffic_pos p, traffic_b b
),
pop AS (
  SELECT d.*,
         CASE WHEN lifetime_total IS NULL THEN 'UNKNOWN'
              WHEN lifetime_total >= -1 AND lifetime_total <= 30 THEN '0-30d'
              WHEN lifetime_total > 30 AND lifetime_total <= 90 THEN '31-90d'
              WHEN lifetime_total > 90 AND lifetime_total <= 180 THEN '91-180d'
              WHEN lifetime_total > 180 AND lifetime_total <= 365 THEN '181-365d'
              WHEN lifetime_total > 365 AND lifetime_total <= 730 THEN '1-2y'
              WHEN lifetime_total > 730 AND lifetime_total <= 10000 THEN '2y+'
              ELSE 'UNKNOWN' END AS tenure_bucket,
         CASE WHEN d.revenue_total_interconnect IS NULL OR lower(CAST(d.revenue_total_interconnect AS VARCHAR)) = 'nan' THEN 'UNKNOWN'
              WHEN d.revenue_total_interconnect = 0 THEN 'ARPU_ZERO'
              WHEN d.revenue_total_interconnect > 0 THEN a.label ELSE 'UNKNOWN' END AS arpu_bucket,
         CASE WHEN d.usage_internet IS NULL OR lower(CAST(d.usage_internet AS VARCHAR)) = 'nan' THEN 'UNKNOWN'
              WHEN d.usage_internet = 0 THEN 'TRAFFIC_ZERO'
              WHEN d.usage_internet > 0 THEN t.label ELSE 'UNKNOWN' END AS traffic_bucket,
         'revenue_total_interconnect' AS revenue_source
  FROM dedup d LEFT JOIN arpu_band a ON d.subs_id = a.subs_id LEFT JOIN traffic_band t ON d.subs_id = t.subs_id
),
long AS (
  SELECT * FROM (SELECT subs_id AS _id, CAST(dt AS VARCHAR) AS dt,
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
         CAST(ivr_lang AS VARCHAR) AS ivr_lang,
         CAST(tenure_bucket AS VARCHAR) AS tenure_bucket,
         CAST(arpu_bucket AS VARCHAR) AS arpu_bucket,
         CAST(traffic_bucket AS VARCHAR) AS traffic_bucket,
         CAST(revenue_source AS VARCHAR) AS revenue_source FROM pop) UNPIVOT INCLUDE NULLS (value FOR feature IN (dt, subs_id, ctn, cust_level, status, region, region_cell, price_plan, price_plan_label, periodicity, subscription_fee, price_change_date, act_date, date_inactive, date_lad, date_abonka, date_contract, balance_end, tranz_flag, days_without_payment, total_recharge, count_recharge, flag_4g, usage_num_out, usage_internet, usage_internet_lte, total_mou, count_sms, revenue_voice, revenue_internet_pak, revenue_roaming, revenue_total_interconnect, revenue_total, gm, active_ind, flag_abonka, first_sim, app_user, balance_user, multiplay, lifetime_total, m2m_flag, gender, age, imei, tac, dev_type, os_name, ivr_lang, tenure_bucket, arpu_bucket, traffic_bucket, revenue_source))
),
stats AS (
  SELECT feature, 100.0 * count_if(value IS NULL) / count(*) AS missing_pct, count(DISTINCT value) AS unique_values
  FROM long GROUP BY feature
),
annotated AS (
  SELECT p.column_name, p.column_type, p.usage, p.column_name IN ('dt', 'subs_id', 'ctn', 'cust_level', 'status', 'region', 'region_cell', 'price_plan', 'price_plan_label', 'periodicity', 'subscription_fee', 'price_change_date', 'act_date', 'date_inactive', 'date_lad', 'date_abonka', 'date_contract', 'balance_end', 'tranz_flag', 'days_without_payment', 'total_recharge', 'count_recharge', 'flag_4g', 'usage_num_out', 'usage_internet', 'usage_internet_lte', 'total_mou', 'count_sms', 'revenue_voice', 'revenue_internet_pak', 'revenue_roaming', 'revenue_total_interconnect', 'revenue_total', 'gm', 'active_ind', 'flag_abonka', 'first_sim', 'app_user', 'balance_user', 'multiplay', 'lifetime_total', 'm2m_flag', 'gender', 'age', 'imei', 'tac', 'dev_type', 'os_name', 'ivr_lang', 'tenure_bucket', 'arpu_bucket', 'traffic_bucket', 'revenue_source') AS exists_in_slice,
         s.missing_pct, CAST(s.unique_values AS BIGINT) AS unique_values,
         CASE WHEN p.column_name IN ('dt', 'subs_id', 'ctn', 'cust_level', 'status', 'region', 'region_cell', 'price_plan', 'price_plan_label', 'periodicity', 'subscription_fee', 'price_change_date', 'act_date', 'date_inactive', 'date_lad', 'date_abonka', 'date_contract', 'balance_end', 'tranz_flag', 'days_without_payment', 'total_recharge', 'count_recharge', 'flag_4g', 'usage_num_out', 'usage_internet', 'usage_internet_lte', 'total_mou', 'count_sms', 'revenue_voice', 'revenue_internet_pak', 'revenue_roaming', 'revenue_total_interconnect', 'revenue_total', 'gm', 'active_ind', 'flag_abonka', 'first_sim', 'app_user', 'balance_user', 'multiplay', 'lifetime_total', 'm2m_flag', 'gender', 'age', 'imei', 'tac', 'dev_type', 'os_name', 'ivr_lang', 'tenure_bucket', 'arpu_bucket', 'traffic_bucket', 'revenue_source') THEN p.usage ELSE 'not_available' END AS decision
  FROM column_policy p LEFT JOIN stats s ON p.column_name = s.feature
)
SELECT * FROM annotated
