-- How far the current report table has been brought up to date.
SELECT max(date_updated) FROM flat_log WHERE table_name = 'flat_current'
