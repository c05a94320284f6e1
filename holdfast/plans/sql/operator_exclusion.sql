-- Every state row with its operator ('home' when unknown), the 'lowcost' brand dropped.
SELECT s.subscription_id, s.eff_dt, s.subs_msisdn, coalesce(o.operator, 'home') AS operator
FROM subs_state s
LEFT JOIN msisdn_operator o ON s.subs_msisdn = o.msisdn
WHERE coalesce(o.operator, 'home') <> 'lowcost'
