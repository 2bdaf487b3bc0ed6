WITH days AS (
    -- Easter by the anonymous Gregorian algorithm.
    SELECT d_date_sk, d_date, year(d_date) AS y, y % 19 AS a, y // 100 AS b, y % 100 AS c,
           (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
           (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l,
           make_date(y, 3, 22) + (h + l - 7 * ((a + 11 * h + 22 * l) // 451))::INT AS easter,
           ['01-01', '06-19', '07-04', '11-11', '12-25'] AS us_fixed,
           strftime(d_date, '%a %m ') || ((day(d_date) + 6) // 7) AS nth_weekday
    FROM date_dim
),
holidays AS (
    SELECT 'cz' AS country, d_date_sk, d_date,
           d_date IN (easter - 2, easter + 1) OR strftime(d_date, '%m-%d') IN (
               '01-01', '05-01', '05-08', '07-05', '07-06', '09-28', '10-28', '11-17', '12-24', '12-25', '12-26'
           ) AS holiday
    FROM days
    UNION ALL
    SELECT 'us', d_date_sk, d_date,
           list_contains(us_fixed, strftime(d_date, '%m-%d'))
           OR isodow(d_date) = 5 AND list_contains(us_fixed, strftime(d_date + 1, '%m-%d'))
           OR isodow(d_date) = 1 AND list_contains(us_fixed, strftime(d_date - 1, '%m-%d'))
           OR nth_weekday IN ('Mon 01 3', 'Mon 02 3', 'Mon 09 1', 'Mon 10 2', 'Thu 11 4')
           OR isodow(d_date) = 1 AND month(d_date) = 5 AND day(d_date) >= 25
    FROM days
)
SELECT country, d_date_sk, d_date, quarter(d_date)::INT AS d_qoy,
       year(d_date) || 'Q' || quarter(d_date) AS d_quarter_name, dayofweek(d_date)::INT AS d_dow,
       dayname(d_date) AS d_day_name, if(isodow(d_date) > 5, 'Y', 'N') AS d_weekend,
       if(holiday, 'Y', 'N') AS d_holiday, isodow(d_date) <= 5 AND NOT holiday AS d_working_day
FROM holidays
