-- Revenue and activity of the targetable base against the holdout, per month and population, and over both.
WITH snapshots AS (SELECT DISTINCT ON (dt, subs_id) * FROM subscriber_month ORDER BY ALL),
firsts AS (
  SELECT DISTINCT ON (subs_id) subs_id, experiment_group, CAST(date_trunc('month', assignment_dt) AS DATE) AS entered
  FROM holdout_ledger ORDER BY subs_id, assignment_dt, created_at, experiment_group
),
members AS (
  SELECT f.*, CASE WHEN s.active_ind = 1 THEN 'active' ELSE 'inactive' END AS population
  FROM firsts f JOIN snapshots s ON s.subs_id = f.subs_id AND s.dt = f.entered
  WHERE f.experiment_group IN ('control', 'test')
),
due AS (
  SELECT d.dt, m.population, m.experiment_group AS g,
    CASE WHEN s.revenue_total IS NULL OR lower(CAST(s.revenue_total AS VARCHAR)) = 'nan' THEN 0 ELSE s.revenue_total END AS revenue,
    CASE WHEN s.active_ind = 1 THEN 1.0 ELSE 0.0 END AS active
  FROM (SELECT DISTINCT dt FROM subscriber_month) d JOIN members m ON m.entered < d.dt
  LEFT JOIN snapshots s ON s.dt = d.dt AND s.subs_id = m.subs_id
),
long AS (
  SELECT dt, population, g, 'revenue' AS metric, revenue AS v FROM due
  UNION ALL SELECT dt, population, g, 'active', active FROM due
),
cells AS (
  SELECT dt, population, metric,
    count(*) FILTER (g = 'control') AS control_n, count(*) FILTER (g = 'test') AS test_n,
    avg(v) FILTER (g = 'control') AS control_mean, avg(v) FILTER (g = 'test') AS test_mean,
    sqrt(var_samp(v) FILTER (g = 'control') / count(*) FILTER (g = 'control') + var_samp(v) FILTER (g = 'test') / count(*) FILTER (g = 'test')) AS se
  FROM long GROUP BY ALL
),
found AS (
  SELECT *, test_mean - control_mean AS effect, test_n / sum(test_n) OVER (PARTITION BY dt, metric) AS w
  FROM cells WHERE control_n > 0 AND test_n > 0
)
SELECT dt, population, metric, control_n, test_n, control_mean, test_mean, effect, se FROM found
UNION ALL
SELECT dt, 'all', metric, CAST(sum(control_n) AS BIGINT), CAST(sum(test_n) AS BIGINT), sum(w * control_mean), sum(w * test_mean), sum(w * effect),
  CASE WHEN count(se) = count(*) THEN sqrt(sum(w * se * w * se)) END
FROM found GROUP BY dt, metric
