-- Numeric profile of the February 2026 eligible extract (customer-level filter applied).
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
  SELECT CASE WHEN lower(CAST(subscription_fee AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(subscription_fee AS DOUBLE) END AS subscription_fee,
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
         CASE WHEN lower(CAST(m2m_flag AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(m2m_flag AS DOUBLE) END AS m2m_flag
  FROM subscriber_month
  WHERE dt = DATE '2026-02-01' AND cust_level IS NOT NULL AND cust_level NOT IN ('employee', 'TEST')
    AND subs_id IN (SELECT subs_id FROM eligible)
),
long AS (
  SELECT * FROM ext UNPIVOT INCLUDE NULLS (value FOR feature IN (subscription_fee, balance_end, tranz_flag, days_without_payment, total_recharge, count_recharge, flag_4g, usage_num_out, usage_internet, usage_internet_lte, total_mou, count_sms, revenue_voice, revenue_internet_pak, revenue_roaming, revenue_total_interconnect, revenue_total, gm, active_ind, flag_abonka, first_sim, app_user, balance_user, multiplay, lifetime_total, m2m_flag))
),
rows_per AS (SELECT count(*) AS total_rows FROM ext),
means AS (SELECT feature, avg(value) AS mu FROM long GROUP BY feature),
agg AS (
  SELECT l.feature, count(value) AS n, count_if(value = 0) AS zeros, avg(value) AS mean, stddev_samp(value) AS std,
         quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.99) AS p99,
         min(value) AS min, max(value) AS max,
         avg(pow(value - mu, 2)) AS m2, avg(pow(value - mu, 3)) AS m3, avg(pow(value - mu, 4)) AS m4
  FROM long l JOIN means m ON l.feature = m.feature GROUP BY l.feature
)
SELECT feature, zeros * 100.0 / (SELECT total_rows FROM rows_per) AS pct_zero, mean, std, p01, p50, p99, min, max,
       CASE WHEN n <= 3 THEN NULL WHEN m2 = 0 THEN 0.0
            ELSE m3 / pow(m2, 1.5) * sqrt(n * (n - 1.0)) / (n - 2.0) END AS skew,
       CASE WHEN n <= 3 THEN NULL WHEN m2 = 0 THEN 0.0
            ELSE ((n + 1.0) * (m4 / (m2 * m2) - 3.0) + 6.0) * (n - 1.0) / ((n - 2.0) * (n - 3.0)) END AS kurtosis
FROM agg
