SELECT strftime(moment, '%m/%d/%Y') AS trans_date, moment::DATE AS filed_day
FROM range(TIMESTAMP '1900-01-01', TIMESTAMP '2100-01-01', INTERVAL 1 DAY) AS days(moment)
