-- Control share of the members of each month, by region, and its distance from the month's share.
WITH snapshots AS (
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY dt, subs_id ORDER BY ctn ASC NULLS LAST, cust_level ASC NULLS LAST, status ASC NULLS LAST, region ASC NULLS LAST, region_cell ASC NULLS LAST, price_plan ASC NULLS LAST, price_plan_label ASC NULLS LAST, periodicity ASC NULLS LAST, subscription_fee ASC NULLS LAST, price_change_date ASC NULLS LAST, act_date ASC NULLS LAST, date_inactive ASC NULLS LAST, date_lad ASC NULLS LAST, date_abonka ASC NULLS LAST, date_contract ASC NULLS LAST, balance_end ASC NULLS LAST, tranz_flag ASC NULLS LAST, days_without_payment ASC NULLS LAST, total_recharge ASC NULLS LAST, count_recharge ASC NULLS LAST, flag_4g ASC NULLS LAST, usage_num_out ASC NULLS LAST, usage_internet ASC NULLS LAST, usage_internet_lte ASC NULLS LAST, total_mou ASC NULLS LAST, count_sms ASC NULLS LAST, revenue_voice ASC NULLS LAST, revenue_internet_pak ASC NULLS LAST, revenue_roaming ASC NULLS LAST, revenue_total_interconnect ASC NULLS LAST, revenue_total ASC NULLS LAST, gm ASC NULLS LAST, active_ind ASC NULLS LAST, flag_abonka ASC NULLS LAST, first_sim ASC NULLS LAST, app_user ASC NULLS LAST, balance_user ASC NULLS LAST, multiplay ASC NULLS LAST, lifetime_total ASC NULLS LAST, m2m_flag ASC NULLS LAST, gender ASC NULLS LAST, age ASC NULLS LAST, imei ASC NULLS LAST, tac ASC NULLS LAST, dev_type ASC NULLS LAST, os_name ASC NULLS LAST, ivr_lang ASC NULLS LAST) AS rn
  FROM subscriber_month
) WHERE rn = 1
),
grouped AS (
  SELECT s.dt, s.subs_id, lower(trim(s.region)) AS region, l.experiment_group, row_number() OVER (
    PARTITION BY s.dt, s.subs_id ORDER BY l.assignment_dt DESC, l.created_at DESC, l.experiment_group ASC) AS rn
  FROM snapshots s JOIN holdout_ledger l ON l.subs_id = s.subs_id AND l.assignment_dt <= s.dt
),
regions AS (
  SELECT dt, region, count(*) AS members, count(*) FILTER (experiment_group = 'control') AS control_subs
  FROM grouped WHERE rn = 1 AND experiment_group IN ('control', 'test') GROUP BY ALL
)
SELECT dt, region, members, control_subs, control_subs / members AS control_share,
       control_subs / members - sum(control_subs) OVER (PARTITION BY dt) / sum(members) OVER (PARTITION BY dt) AS share_gap
FROM regions
