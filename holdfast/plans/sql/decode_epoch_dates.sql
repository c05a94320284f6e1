-- Epoch-coded snapshot columns decoded to UTC timestamps and dates.
SELECT dt, subs_id,
       to_timestamp(price_change_date) AS price_change_date, to_timestamp(act_date) AS act_date,
       to_timestamp(date_abonka) AS date_abonka, to_timestamp(date_contract) AS date_contract,
       DATE '1970-01-01' + CAST(date_inactive AS INTEGER) AS date_inactive,
       DATE '1970-01-01' + CAST(date_lad AS INTEGER) AS date_lad
FROM subscriber_month
