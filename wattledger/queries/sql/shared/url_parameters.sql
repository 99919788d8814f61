url_parameters AS (
    SELECT request_id, endpoint_id, success,
           regexp_extract_all(url, 'date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1)[1] AS delivery_date,
           regexp_extract_all(url, 'deliveryArea=([^&]+)', 1)[1] AS delivery_area
    FROM api_request_log
)
