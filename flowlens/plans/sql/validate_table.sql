SELECT unnest(['has_day_column', 'has_rows', 'has_valid_days', 'all_days_valid', 'days_are_unique']) AS "check",
       unnest([true, count(*) > 0, count(day) > 0, count(day) = count(*), count(DISTINCT (series_id, day)) = count(*)])
           AS passed
FROM series_flows
