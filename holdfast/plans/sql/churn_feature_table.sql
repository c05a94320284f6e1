-- Eligible subscribers per month with trends over earlier months and whether they left in the next one.
WITH months AS (SELECT DISTINCT dt, last_day(dt) AS month_end FROM subscriber_month),
eligible AS (
  SELECT DISTINCT m.dt, CAST(s.subscription_id AS BIGINT) AS subs_id
  FROM months m JOIN subs_state s ON s.eff_dt = m.month_end
  LEFT JOIN msisdn_operator o ON s.subs_msisdn = o.msisdn
  WHERE s.subs_termination_time >= timezone('UTC', CAST(m.dt + 1 AS TIMESTAMP))
    AND coalesce(o.operator, 'home') <> 'lowcost'
    AND NOT (lower(s.subs_category) LIKE '%employee%') AND NOT (lower(s.subs_category) LIKE '%test%')
    AND NOT EXISTS (
      SELECT 1 FROM subs_packs p WHERE p.subscription_id = s.subscription_id AND p.package_code = 'M2M'
        AND (p.subspack_deactivated_at IS NULL OR p.subspack_deactivated_at > timezone('UTC', CAST(m.month_end AS TIMESTAMP))))
),
exits AS (
  SELECT CAST(subscription_id AS BIGINT) AS subs_id, eff_dt, CAST(timezone('UTC', max(subs_termination_time)) AS DATE) AS exit_date
  FROM subs_state WHERE subs_termination_time IS NOT NULL GROUP BY ALL
),
snapshots AS (SELECT DISTINCT ON (dt, subs_id) * FROM subscriber_month ORDER BY ALL),
clean AS (
  SELECT * REPLACE (
    CASE WHEN lower(CAST(balance_end AS VARCHAR)) <> 'nan' THEN balance_end END AS balance_end,
    CASE WHEN lower(CAST(revenue_total AS VARCHAR)) <> 'nan' THEN revenue_total END AS revenue_total,
    CASE WHEN lower(CAST(total_recharge AS VARCHAR)) <> 'nan' THEN total_recharge END AS total_recharge,
    CASE WHEN lower(CAST(usage_internet AS VARCHAR)) <> 'nan' THEN usage_internet END AS usage_internet)
  FROM snapshots
)
SELECT c.dt, c.subs_id, CASE WHEN n.exit_date IS NOT NULL THEN CAST(n.exit_date <= last_day(n.eff_dt) AS INT) END AS churned,
  c.region, c.cust_level, c.periodicity, c.active_ind, c.app_user, c.lifetime_total, c.days_without_payment, c.balance_end,
  c.revenue_total, c.revenue_total - p.revenue_total AS revenue_delta,
  (SELECT avg(r.revenue_total) FROM clean r WHERE r.subs_id = c.subs_id AND r.dt BETWEEN c.dt - INTERVAL 2 MONTH AND c.dt) AS revenue_mean_3m,
  c.total_recharge, c.total_recharge - p.total_recharge AS recharge_delta,
  c.usage_internet, c.usage_internet - p.usage_internet AS usage_delta,
  (SELECT arg_max(struct_pack(plan := e.price_plan), e.dt).plan IS DISTINCT FROM c.price_plan FROM clean e WHERE e.subs_id = c.subs_id AND e.dt < c.dt HAVING count(*) > 0) AS plan_changed,
  CAST(CASE WHEN c.active_ind IS DISTINCT FROM 1 THEN 0 ELSE (
    SELECT count(*) FROM clean a WHERE a.subs_id = c.subs_id AND a.dt <= c.dt AND
      (SELECT count(*) FROM clean b WHERE b.subs_id = c.subs_id AND b.dt BETWEEN a.dt AND c.dt AND b.active_ind = 1) = date_diff('month', a.dt, c.dt) + 1
  ) END AS INT) AS active_months
FROM clean c
JOIN eligible USING (dt, subs_id)
JOIN exits x ON x.subs_id = c.subs_id AND x.eff_dt = last_day(c.dt) AND x.exit_date > x.eff_dt
LEFT JOIN exits n ON n.subs_id = c.subs_id AND n.eff_dt = last_day(c.dt + INTERVAL 1 MONTH)
LEFT JOIN clean p ON p.subs_id = c.subs_id AND p.dt = c.dt - INTERVAL 1 MONTH
