-- Placeholder share and date range of each date column of the extract.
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
dates AS (
  SELECT * FROM (SELECT dt AS dt,
         DATE '1970-01-01' + CAST(date_inactive AS INTEGER) AS date_inactive,
         DATE '1970-01-01' + CAST(date_lad AS INTEGER) AS date_lad,
         DATE '1970-01-01' + CAST(floor(price_change_date / 86400) AS INTEGER) AS price_change_date,
         DATE '1970-01-01' + CAST(floor(act_date / 86400) AS INTEGER) AS act_date,
         DATE '1970-01-01' + CAST(floor(date_abonka / 86400) AS INTEGER) AS date_abonka,
         DATE '1970-01-01' + CAST(floor(date_contract / 86400) AS INTEGER) AS date_contract FROM ext) UNPIVOT INCLUDE NULLS (value FOR feature IN (dt, date_inactive, date_lad, price_change_date, act_date, date_abonka, date_contract))
)
SELECT feature,
       CASE WHEN count(value) > 0 THEN 100.0 * count_if(value = DATE '1970-01-01') / count(*) END AS pct_1970,
       coalesce(strftime(min(value), '%Y-%m-%d'), '') AS min_date,
       coalesce(strftime(max(value), '%Y-%m-%d'), '') AS max_date
FROM dates GROUP BY feature
