-- The default service date, a Monday, and the weekend before it.
SELECT DATE '2023-11-27' - days_before AS service_date FROM (VALUES (0), (1), (2)) AS t(days_before)
