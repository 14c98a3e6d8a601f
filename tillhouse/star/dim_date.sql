SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_key, full_date,
       year(full_date)::INTEGER AS year, quarter(full_date)::INTEGER AS quarter,
       month(full_date)::INTEGER AS month, monthname(full_date) AS month_name,
       -- %U counts weeks from the first Sunday, and calls the days before it week 0.
       (strftime(full_date, '%U')::INTEGER
           + (dayofweek(date_trunc('year', full_date)) <> 0)::INTEGER) AS week_of_year,
       day(full_date)::INTEGER AS day_of_month, (dayofweek(full_date) + 1)::INTEGER AS day_of_week,
       dayname(full_date) AS day_name, isodow(full_date) >= 6 AS is_weekend
FROM calendar_days
