-- Recommendation of each capacity design against the core baseline.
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
keyed AS (
  SELECT 'core_mandatory' AS design, concat_ws('|', coalesce(CAST(active_ind AS VARCHAR), 'MISSING'), coalesce(CAST(cust_level AS VARCHAR), 'MISSING'), coalesce(CAST(region AS VARCHAR), 'MISSING'), coalesce(CAST(periodicity AS VARCHAR), 'MISSING'), coalesce(CAST(flag_4g AS VARCHAR), 'MISSING'), coalesce(CAST(flag_abonka AS VARCHAR), 'MISSING'), coalesce(CAST(tenure_bucket AS VARCHAR), 'MISSING'), coalesce(CAST(arpu_bucket AS VARCHAR), 'MISSING'), coalesce(CAST(traffic_bucket AS VARCHAR), 'MISSING'), coalesce(CAST(app_user AS VARCHAR), 'MISSING')) AS strata_key FROM pop
  UNION ALL
  SELECT 'core_plus_tranz_flag' AS design, concat_ws('|', coalesce(CAST(active_ind AS VARCHAR), 'MISSING'), coalesce(CAST(cust_level AS VARCHAR), 'MISSING'), coalesce(CAST(region AS VARCHAR), 'MISSING'), coalesce(CAST(periodicity AS VARCHAR), 'MISSING'), coalesce(CAST(flag_4g AS VARCHAR), 'MISSING'), coalesce(CAST(flag_abonka AS VARCHAR), 'MISSING'), coalesce(CAST(tenure_bucket AS VARCHAR), 'MISSING'), coalesce(CAST(arpu_bucket AS VARCHAR), 'MISSING'), coalesce(CAST(traffic_bucket AS VARCHAR), 'MISSING'), coalesce(CAST(app_user AS VARCHAR), 'MISSING'), coalesce(CAST(tranz_flag AS VARCHAR), 'MISSING')) AS strata_key FROM pop
  UNION ALL
  SELECT 'core_plus_all_candidates' AS design, concat_ws('|', coalesce(CAST(active_ind AS VARCHAR), 'MISSING'), coalesce(CAST(cust_level AS VARCHAR), 'MISSING'), coalesce(CAST(region AS VARCHAR), 'MISSING'), coalesce(CAST(periodicity AS VARCHAR), 'MISSING'), coalesce(CAST(flag_4g AS VARCHAR), 'MISSING'), coalesce(CAST(flag_abonka AS VARCHAR), 'MISSING'), coalesce(CAST(tenure_bucket AS VARCHAR), 'MISSING'), coalesce(CAST(arpu_bucket AS VARCHAR), 'MISSING'), coalesce(CAST(traffic_bucket AS VARCHAR), 'MISSING'), coalesce(CAST(app_user AS VARCHAR), 'MISSING'), coalesce(CAST(tranz_flag AS VARCHAR), 'MISSING'), coalesce(CAST(balance_user AS VARCHAR), 'MISSING'), coalesce(CAST(multiplay AS VARCHAR), 'MISSING'), coalesce(CAST(first_sim AS VARCHAR), 'MISSING')) AS strata_key FROM pop
),
sizes AS (SELECT design, strata_key, count(*) AS n FROM keyed GROUP BY 1, 2),
summary AS (
  SELECT design, count(*) AS n_strata, avg(n) AS mean_strata_size,
         quantile_cont(n, 0.5) AS median_strata_size, quantile_cont(n, 0.1) AS p10_strata_size,
         quantile_cont(n, 0.9) AS p90_strata_size, max(n) AS largest_stratum,
         count_if(n < 5) AS strata_lt_5, count_if(n < 10) AS strata_lt_10, count_if(n < 50) AS strata_lt_50,
         coalesce(sum(n) FILTER (WHERE n < 5), 0) * 100.0 / sum(n) AS rows_share_lt_5_pct,
         coalesce(sum(n) FILTER (WHERE n < 10), 0) * 100.0 / sum(n) AS rows_share_lt_10_pct,
         coalesce(sum(n) FILTER (WHERE n < 20), 0) * 100.0 / sum(n) AS rows_share_lt_20_pct,
         coalesce(sum(n) FILTER (WHERE n < 50), 0) * 100.0 / sum(n) AS rows_share_lt_50_pct
  FROM sizes GROUP BY design
),
levels AS (SELECT count(DISTINCT coalesce(CAST(active_ind AS VARCHAR), 'MISSING')) AS active_ind, count(DISTINCT coalesce(CAST(cust_level AS VARCHAR), 'MISSING')) AS cust_level, count(DISTINCT coalesce(CAST(region AS VARCHAR), 'MISSING')) AS region, count(DISTINCT coalesce(CAST(periodicity AS VARCHAR), 'MISSING')) AS periodicity, count(DISTINCT coalesce(CAST(flag_4g AS VARCHAR), 'MISSING')) AS flag_4g, count(DISTINCT coalesce(CAST(flag_abonka AS VARCHAR), 'MISSING')) AS flag_abonka, count(DISTINCT coalesce(CAST(tenure_bucket AS VARCHAR), 'MISSING')) AS tenure_bucket, count(DISTINCT coalesce(CAST(arpu_bucket AS VARCHAR), 'MISSING')) AS arpu_bucket, count(DISTINCT coalesce(CAST(traffic_bucket AS VARCHAR), 'MISSING')) AS traffic_bucket, count(DISTINCT coalesce(CAST(app_user AS VARCHAR), 'MISSING')) AS app_user, count(DISTINCT coalesce(CAST(tranz_flag AS VARCHAR), 'MISSING')) AS tranz_flag, count(DISTINCT coalesce(CAST(balance_user AS VARCHAR), 'MISSING')) AS balance_user, count(DISTINCT coalesce(CAST(multiplay AS VARCHAR), 'MISSING')) AS multiplay, count(DISTINCT coalesce(CAST(first_sim AS VARCHAR), 'MISSING')) AS first_sim FROM pop),
theory AS (
  SELECT 'core_mandatory' AS design, 'active_ind, cust_level, region, periodicity, flag_4g, flag_abonka, tenure_bucket, arpu_bucket, traffic_bucket, app_user' AS columns, 10 AS n_columns, CAST(CAST(active_ind AS DECIMAL(38,0)) * CAST(cust_level AS DECIMAL(38,0)) * CAST(region AS DECIMAL(38,0)) * CAST(periodicity AS DECIMAL(38,0)) * CAST(flag_4g AS DECIMAL(38,0)) * CAST(flag_abonka AS DECIMAL(38,0)) * CAST(tenure_bucket AS DECIMAL(38,0)) * CAST(arpu_bucket AS DECIMAL(38,0)) * CAST(traffic_bucket AS DECIMAL(38,0)) * CAST(app_user AS DECIMAL(38,0)) AS DECIMAL(38,0)) AS theoretical_max_groups FROM levels
  UNION ALL
  SELECT 'core_plus_tranz_flag' AS design, 'active_ind, cust_level, region, periodicity, flag_4g, flag_abonka, tenure_bucket, arpu_bucket, traffic_bucket, app_user, tranz_flag' AS columns, 11 AS n_columns, CAST(CAST(active_ind AS DECIMAL(38,0)) * CAST(cust_level AS DECIMAL(38,0)) * CAST(region AS DECIMAL(38,0)) * CAST(periodicity AS DECIMAL(38,0)) * CAST(flag_4g AS DECIMAL(38,0)) * CAST(flag_abonka AS DECIMAL(38,0)) * CAST(tenure_bucket AS DECIMAL(38,0)) * CAST(arpu_bucket AS DECIMAL(38,0)) * CAST(traffic_bucket AS DECIMAL(38,0)) * CAST(app_user AS DECIMAL(38,0)) * CAST(tranz_flag AS DECIMAL(38,0)) AS DECIMAL(38,0)) AS theoretical_max_groups FROM levels
  UNION ALL
  SELECT 'core_plus_all_candidates' AS design, 'active_ind, cust_level, region, periodicity, flag_4g, flag_abonka, tenure_bucket, arpu_bucket, traffic_bucket, app_user, tranz_flag, balance_user, multiplay, first_sim' AS columns, 14 AS n_columns, CAST(CAST(active_ind AS DECIMAL(38,0)) * CAST(cust_level AS DECIMAL(38,0)) * CAST(region AS DECIMAL(38,0)) * CAST(periodicity AS DECIMAL(38,0)) * CAST(flag_4g AS DECIMAL(38,0)) * CAST(flag_abonka AS DECIMAL(38,0)) * CAST(tenure_bucket AS DECIMAL(38,0)) * CAST(arpu_bucket AS DECIMAL(38,0)) * CAST(traffic_bucket AS DECIMAL(38,0)) * CAST(app_user AS DECIMAL(38,0)) * CAST(tranz_flag AS DECIMAL(38,0)) * CAST(balance_user AS DECIMAL(38,0)) * CAST(multiplay AS DECIMAL(38,0)) * CAST(first_sim AS DECIMAL(38,0)) AS DECIMAL(38,0)) AS theoretical_max_groups FROM levels
),
capacity AS (
  SELECT t.design, t.columns, CAST(t.n_columns AS INTEGER) AS n_columns, t.theoretical_max_groups,
         CAST(s.n_strata AS BIGINT) AS observed_strata_in_slice, s.median_strata_size,
         s.rows_share_lt_10_pct, s.rows_share_lt_20_pct
  FROM theory t JOIN summary s ON t.design = s.design
),
base AS (SELECT observed_strata_in_slice AS b_strata, rows_share_lt_10_pct AS b_share FROM capacity WHERE design = 'core_mandatory'),
verdict AS (
  SELECT c.*, CASE WHEN c.design = 'core_mandatory' THEN 'baseline'
                   WHEN c.median_strata_size < 5 OR c.rows_share_lt_10_pct >= 0.50 THEN 'reject'
                   WHEN c.observed_strata_in_slice > b.b_strata * 1.15 OR c.rows_share_lt_10_pct > b.b_share + 0.03 THEN 'borderline'
                   ELSE 'allowed' END AS recommendation
  FROM capacity c, base b
)
SELECT design, recommendation FROM verdict
