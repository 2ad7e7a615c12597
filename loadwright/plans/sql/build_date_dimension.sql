SELECT k.range_id, k.date_key, k.date, k.full_date_uk, k.full_date_usa, a.day_of_month, a.day_suffix, a.day_name,
       a.day_of_week_usa, a.day_of_week_uk, o.day_of_week_in_month, o.day_of_week_in_year, o.day_of_quarter, a.day_of_year,
       w.week_of_month, w.week_of_quarter, w.week_of_year, l.month, l.month_name, l.month_of_quarter, l.quarter, l.quarter_name,
       l.year, l.year_name, l.month_year, l.mmyyyy, b.first_day_of_month, b.last_day_of_month, b.first_day_of_quarter,
       b.last_day_of_quarter, b.first_day_of_year, b.last_day_of_year, h.is_holiday_usa, a.is_weekday, h.holiday_usa,
       h.is_holiday_uk, h.holiday_uk
FROM ({{date_keys}}) k
JOIN ({{day_attributes}}) a USING (range_id, date)
JOIN ({{weekday_occurrences}}) o USING (range_id, date)
JOIN ({{week_numbers}}) w USING (range_id, date)
JOIN ({{period_labels}}) l USING (range_id, date)
JOIN ({{period_bounds}}) b USING (range_id, date)
JOIN ({{holiday_flags}}) h USING (range_id, date)
UNION ALL
SELECT * FROM ({{unknown_member}})
