market, delivery_date,
strftime(timezone('Europe/London', delivery_start), '%H:%M - ')
    || strftime(timezone('Europe/London', delivery_end), '%H:%M') AS time_window_gmt,
* EXCLUDE (market, delivery_date)
