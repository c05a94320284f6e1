-- Campaign subscribers with their group and features as they stood when first added.
WITH pairs AS (
  SELECT campaign_id, subs_id, min(added_at) AS first_added_at,
         CAST(timezone('UTC', min(added_at)) AS DATE) AS start
  FROM campaign_audience WHERE subs_id IS NOT NULL GROUP BY ALL
),
grouped AS (
  SELECT p.*, l.experiment_group, l.assignment_dt, row_number() OVER (
    PARTITION BY p.campaign_id, p.subs_id
    ORDER BY l.assignment_dt DESC, l.created_at DESC, l.experiment_group ASC) AS rn
  FROM pairs p JOIN holdout_ledger l ON l.subs_id = p.subs_id AND l.assignment_dt <= p.start
),
snapshots AS (
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY dt, subs_id ORDER BY ctn ASC NULLS LAST, cust_level ASC NULLS LAST, status ASC NULLS LAST, region ASC NULLS LAST, region_cell ASC NULLS LAST, price_plan ASC NULLS LAST, price_plan_label ASC NULLS LAST, periodicity ASC NULLS LAST, subscription_fee ASC NULLS LAST, price_change_date ASC NULLS LAST, act_date ASC NULLS LAST, date_inactive ASC NULLS LAST, date_lad ASC NULLS LAST, date_abonka ASC NULLS LAST, date_contract ASC NULLS LAST, balance_end ASC NULLS LAST, tranz_flag ASC NULLS LAST, days_without_payment ASC NULLS LAST, total_recharge ASC NULLS LAST, count_recharge ASC NULLS LAST, flag_4g ASC NULLS LAST, usage_num_out ASC NULLS LAST, usage_internet ASC NULLS LAST, usage_internet_lte ASC NULLS LAST, total_mou ASC NULLS LAST, count_sms ASC NULLS LAST, revenue_voice ASC NULLS LAST, revenue_internet_pak ASC NULLS LAST, revenue_roaming ASC NULLS LAST, revenue_total_interconnect ASC NULLS LAST, revenue_total ASC NULLS LAST, gm ASC NULLS LAST, active_ind ASC NULLS LAST, flag_abonka ASC NULLS LAST, first_sim ASC NULLS LAST, app_user ASC NULLS LAST, balance_user ASC NULLS LAST, multiplay ASC NULLS LAST, lifetime_total ASC NULLS LAST, m2m_flag ASC NULLS LAST, gender ASC NULLS LAST, age ASC NULLS LAST, imei ASC NULLS LAST, tac ASC NULLS LAST, dev_type ASC NULLS LAST, os_name ASC NULLS LAST, ivr_lang ASC NULLS LAST) AS rn
  FROM subscriber_month
) WHERE rn = 1
),
seen AS (
  SELECT p.campaign_id, p.subs_id, max(s.dt) AS snapshot_dt
  FROM pairs p JOIN snapshots s ON s.subs_id = p.subs_id AND s.dt <= p.start GROUP BY ALL
)
SELECT g.campaign_id, g.subs_id, g.experiment_group, g.assignment_dt, g.first_added_at, v.snapshot_dt,
       s.revenue_total_interconnect, s.revenue_total, s.total_recharge, s.balance_end, s.usage_internet, s.total_mou,
       s.lifetime_total, s.days_without_payment
FROM grouped g
LEFT JOIN seen v ON v.campaign_id = g.campaign_id AND v.subs_id = g.subs_id
LEFT JOIN snapshots s ON s.subs_id = g.subs_id AND s.dt = v.snapshot_dt
WHERE g.rn = 1 AND g.experiment_group IN ('control', 'test')
