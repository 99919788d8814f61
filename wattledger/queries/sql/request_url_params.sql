WITH ${url_parameters}
SELECT request_id, delivery_date, delivery_area FROM url_parameters
