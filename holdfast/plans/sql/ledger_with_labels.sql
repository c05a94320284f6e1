-- The ledger with its four display labels.
SELECT *,
  CASE experiment_group WHEN 'control' THEN 'UCG' WHEN 'test' THEN 'TARGET' ELSE 'UNKNOWN_GROUP' END AS group_short_name,
  CASE experiment_group WHEN 'control' THEN '***' WHEN 'test' THEN 'TARGETABLE_BASE' ELSE 'UNKNOWN_GROUP' END AS experiment_group_name,
  CASE experiment_group WHEN 'control' THEN 'Universal control group' WHEN 'test' THEN 'Targetable base' ELSE 'Unknown group' END AS group_display_name,
  CASE experiment_group
    WHEN 'control' THEN 'Permanent holdout kept out of every marketing campaign.'
    WHEN 'test' THEN 'Subscribers campaigns may target; compared against the holdout.'
    ELSE 'Group text not recognised; check the row before using it.' END AS group_description
FROM holdout_ledger
