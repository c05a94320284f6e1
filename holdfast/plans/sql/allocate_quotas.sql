-- Largest-remainder control quotas per stratum of the month's new units.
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
),
banded AS (
  SELECT *,
         CASE WHEN lifetime_total IS NULL THEN 'UNKNOWN'
            WHEN lifetime_total >= -1 AND lifetime_total <= 30 THEN '0-30d'
            WHEN lifetime_total > 30 AND lifetime_total <= 90 THEN '31-90d'
            WHEN lifetime_total > 90 AND lifetime_total <= 180 THEN '91-180d'
            WHEN lifetime_total > 180 AND lifetime_total <= 365 THEN '181-365d'
            WHEN lifetime_total > 365 AND lifetime_total <= 730 THEN '1-2y'
            WHEN lifetime_total > 730 AND lifetime_total <= 10000 THEN '2y+'
            ELSE 'UNKNOWN' END AS tenure_bucket,
         CASE WHEN revenue_total IS NULL OR lower(CAST(revenue_total AS VARCHAR)) = 'nan' THEN 'UNKNOWN'
            WHEN revenue_total = 0 THEN 'ARPU_ZERO'
            WHEN revenue_total > 0 AND revenue_total <= 10 THEN 'ARPU_0_10'
            WHEN revenue_total > 10 AND revenue_total <= 300 THEN 'ARPU_10_300'
            WHEN revenue_total > 300 AND revenue_total <= 500 THEN 'ARPU_300_500'
            WHEN revenue_total > 500 AND revenue_total <= 700 THEN 'ARPU_500_700'
            WHEN revenue_total > 700 AND revenue_total <= 1000 THEN 'ARPU_700_1000'
            WHEN revenue_total > 1000 AND revenue_total <= 2000 THEN 'ARPU_1000_2000'
            WHEN revenue_total > 2000 THEN 'ARPU_2000_PLUS'
            ELSE 'UNKNOWN' END AS arpu_bucket,
         CASE WHEN usage_internet IS NULL OR lower(CAST(usage_internet AS VARCHAR)) = 'nan' THEN 'UNKNOWN'
            WHEN usage_internet = 0 THEN 'TRAFFIC_ZERO'
            WHEN usage_internet > 0 AND usage_internet <= 500 THEN 'TRAFFIC_LIGHT'
            WHEN usage_internet > 500 AND usage_internet <= 2000 THEN 'TRAFFIC_MID'
            WHEN usage_internet > 2000 AND usage_internet <= 8000 THEN 'TRAFFIC_HEAVY'
            WHEN usage_internet > 8000 THEN 'TRAFFIC_TOP'
            ELSE 'UNKNOWN' END AS traffic_bucket
  FROM slice
),
keyed AS (SELECT *, concat_ws('|', coalesce(CAST(active_ind AS VARCHAR), 'MISSING'), coalesce(CAST(cust_level AS VARCHAR), 'MISSING'), coalesce(CAST(region AS VARCHAR), 'MISSING'), coalesce(CAST(periodicity AS VARCHAR), 'MISSING'), coalesce(CAST(flag_4g AS VARCHAR), 'MISSING'), coalesce(CAST(flag_abonka AS VARCHAR), 'MISSING'), coalesce(CAST(tenure_bucket AS VARCHAR), 'MISSING'), coalesce(CAST(arpu_bucket AS VARCHAR), 'MISSING'), coalesce(CAST(traffic_bucket AS VARCHAR), 'MISSING'), coalesce(CAST(app_user AS VARCHAR), 'MISSING')) AS strata_key FROM banded),
counts AS (SELECT strata_key, count(*) AS n FROM keyed WHERE existing_experiment_group IS NULL GROUP BY strata_key),
q AS (
  SELECT strata_key, n, n * CAST(0.1 AS DOUBLE) AS target_float, CAST(floor(n * CAST(0.1 AS DOUBLE)) AS BIGINT) AS target_floor
  FROM counts
),
q2 AS (
  SELECT *, target_float - target_floor AS fractional,
         row_number() OVER (ORDER BY target_float - target_floor DESC, n DESC, strata_key ASC) AS remainder_rank,
         CAST(round_even(sum(n) OVER () * CAST(0.1 AS DOUBLE), 0) AS BIGINT) - sum(target_floor) OVER () AS leftover
  FROM q
)
SELECT strata_key, CAST(n AS BIGINT) AS n, target_float, target_floor, fractional,
       CAST(remainder_rank AS INTEGER) AS remainder_rank,
       CAST(target_floor + CASE WHEN remainder_rank <= leftover THEN 1 ELSE 0 END AS BIGINT) AS k
FROM q2
