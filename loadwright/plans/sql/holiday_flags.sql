WITH s AS (SELECT range_id, date FROM ({{date_spine}})),
us AS (SELECT range_id, date, holiday_usa FROM ({{us_fixed_holidays}})
       UNION ALL SELECT range_id, date, holiday_usa FROM ({{nth_weekday_holidays}})
       UNION ALL SELECT range_id, date, holiday_usa FROM ({{edge_weekday_holidays}})
       UNION ALL SELECT range_id, date, holiday_usa FROM ({{election_day}})),
uk AS (SELECT range_id, date, holiday_uk FROM ({{uk_holidays}}))
SELECT s.range_id, s.date, us.holiday_usa IS NOT NULL AS is_holiday_usa, us.holiday_usa,
       uk.holiday_uk IS NOT NULL AS is_holiday_uk, uk.holiday_uk
FROM s LEFT JOIN us USING (range_id, date) LEFT JOIN uk USING (range_id, date)
