-- Eligible subscribers of 2026-02 with no assignment on or before the month.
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
month_rows AS (
  SELECT subs_id,
         active_ind,
         status,
         cust_level,
         region,
         periodicity,
         flag_4g,
         flag_abonka,
         lifetime_total,
         CASE WHEN lower(CAST(revenue_total_interconnect AS VARCHAR)) = 'nan' THEN NULL ELSE revenue_total_interconnect END AS revenue_total_interconnect,
         CASE WHEN lower(CAST(revenue_total AS VARCHAR)) = 'nan' THEN NULL ELSE revenue_total END AS revenue_total,
         CASE WHEN lower(CAST(usage_internet AS VARCHAR)) = 'nan' THEN NULL ELSE usage_internet END AS usage_internet,
         tranz_flag,
         balance_user,
         multiplay,
         app_user,
         first_sim,
         days_without_payment,
         CASE WHEN lower(CAST(total_recharge AS VARCHAR)) = 'nan' THEN NULL ELSE total_recharge END AS total_recharge,
         CASE WHEN lower(CAST(balance_end AS VARCHAR)) = 'nan' THEN NULL ELSE balance_end END AS balance_end,
         CASE WHEN lower(CAST(total_mou AS VARCHAR)) = 'nan' THEN NULL ELSE total_mou END AS total_mou
  FROM subscriber_month
  WHERE dt = DATE '2026-02-01' AND subs_id IN (SELECT subs_id FROM eligible)
),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY subs_id ORDER BY active_ind ASC NULLS LAST, status ASC NULLS LAST, cust_level ASC NULLS LAST, region ASC NULLS LAST, periodicity ASC NULLS LAST, flag_4g ASC NULLS LAST, flag_abonka ASC NULLS LAST, lifetime_total ASC NULLS LAST, revenue_total_interconnect ASC NULLS LAST, revenue_total ASC NULLS LAST, usage_internet ASC NULLS LAST, tranz_flag ASC NULLS LAST, balance_user ASC NULLS LAST, multiplay ASC NULLS LAST, app_user ASC NULLS LAST, first_sim ASC NULLS LAST, days_without_payment ASC NULLS LAST, total_recharge ASC NULLS LAST, balance_end ASC NULLS LAST, total_mou ASC NULLS LAST) AS rn FROM month_rows
  ) WHERE rn = 1
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY subs_id ORDER BY assignment_dt DESC, created_at DESC, experiment_group ASC, split_hash ASC) AS rn
    FROM holdout_ledger WHERE assignment_dt <= DATE '2026-02-01'
  ) WHERE rn = 1
),
slice AS (
  SELECT d.*, l.experiment_group AS existing_experiment_group, l.is_control AS existing_is_control, l.assignment_dt AS existing_assignment_dt, l.first_seen_dt AS existing_first_seen_dt, l.split_hash AS existing_split_hash, l.control_pct AS existing_control_pct, l.salt AS existing_salt, l.assignment_version AS existing_assignment_version
  FROM dedup d LEFT JOIN latest l ON d.subs_id = l.subs_id
)
SELECT subs_id, active_ind, status, cust_level, region, periodicity, flag_4g, flag_abonka, lifetime_total, revenue_total_interconnect, revenue_total, usage_internet, tranz_flag, balance_user, multiplay, app_user, first_sim, days_without_payment, total_recharge, balance_end, total_mou FROM slice WHERE existing_experiment_group IS NULL
