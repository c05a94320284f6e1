-- State rows whose category is present and names neither staff nor test, in any case.
SELECT subscription_id, eff_dt, subs_termination_time, subs_msisdn, subs_category
FROM subs_state
WHERE subs_category IS NOT NULL
  AND NOT (lower(subs_category) LIKE '%employee%')
  AND NOT (lower(subs_category) LIKE '%test%')
