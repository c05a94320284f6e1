-- Subscribers whose ledger rows disagree on group.
SELECT subs_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT experiment_group) AS BIGINT) AS n_groups,
       list_sort(list_distinct(list(experiment_group))) AS groups,
       min(assignment_dt) AS first_assignment_dt, max(assignment_dt) AS last_assignment_dt
FROM holdout_ledger GROUP BY subs_id HAVING count(DISTINCT experiment_group) > 1
