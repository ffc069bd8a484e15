-- The default service date.
SELECT DATE '2023-11-27' AS service_date
