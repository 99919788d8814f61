${json_bodies},
layouts(parser_fn, feed, period_list, area_map, members, typed_keys) AS (
    VALUES ('parse_da_price', 'price', 'multiAreaEntries', 'entryPerArea', [], ['version', 'exchangeRate']),
           ('parse_da_idx_price', 'index', 'multiIndexEntries', 'entryPerArea', [], ['version']),
           ('parse_intraday', 'intraday', 'multiIndexEntries', 'entryPerArea', [], ['version']),
           ('parse_da_vol', 'volume', 'multiAreaEntries', 'entryPerArea', ['buy', 'sell'], ['version']),
           ('parse_da_capacity', 'capacity', 'capacities', 'importsByConnection', [],
            ['totalImport', 'totalExport']),
           ('parse_da_flow', 'flow', 'flows', 'byConnectionArea', ['import', 'export', 'netPosition'],
            ['version', 'totalImport', 'totalExport', 'totalNetPosition'])
),
documents AS MATERIALIZED (
    SELECT request_id, processed_at IS NULL AND status_code = 200 AS is_pending, status_code, created, content,
           body, e.parser_fn, layouts.* EXCLUDE (parser_fn),
           -- DuckDB reads JSON numbers as doubles, so long ones are carried through as strings marked with #.
           json_extract(
               TRY_CAST(regexp_replace(nullif(content, ''), ':\s*(-?[0-9.]{16,})(\s*[,}])', ':"#\1"\2', 'g') AS JSON),
               '$.' || period_list
           ) AS periods,
           (body ->> 'market') AS market,
           TRY_CAST(body ->> 'deliveryDateCET' AS DATE) AS delivery_date,
           TRY_CAST(body ->> 'updatedAt' AS TIMESTAMPTZ) AS updated_at,
           ifnull(TRY_CAST(body ->> 'version' AS INT), 1) AS version,
           (body ->> 'currency') AS currency,
           (body ->> 'dataSource') AS data_source,
           (body ->> 'deliveryArea') AS delivery_area,
           (body ->> 'unit') AS unit,
           (body ->> 'status') AS status,
           TRY_CAST(body ->> 'exchangeRate' AS DECIMAL(18, 6)) AS exchange_rate,
           TRY_CAST(body ->> 'totalImport' AS DECIMAL(18, 6)) AS total_import,
           TRY_CAST(body ->> 'totalExport' AS DECIMAL(18, 6)) AS total_export,
           TRY_CAST(body ->> 'totalNetPosition' AS DECIMAL(18, 6)) AS total_net_pos
    FROM api_request_log
    JOIN api_endpoint e USING (endpoint_id)
    JOIN json_bodies ON id = request_id
    LEFT JOIN layouts ON layouts.parser_fn = e.parser_fn
    WHERE status_code BETWEEN 200 AND 299
),
periods AS MATERIALIZED (
    SELECT request_id, feed, members, p.key::INT + 1 AS period_no, p.value AS period,
           TRY_CAST(p.value ->> 'deliveryStart' AS TIMESTAMPTZ) AS delivery_start,
           TRY_CAST(p.value ->> 'deliveryEnd' AS TIMESTAMPTZ) AS delivery_end,
           json_extract(p.value, '$.' || area_map) AS areas,
           -- Feeds with one map get a second with a single entry, so that all rows are pairs.
           CASE WHEN feed = 'capacity' THEN p.value -> 'exportsByConnection' ELSE '{"": 0}'::JSON END AS exports
    FROM documents, json_each(CASE WHEN json_type(periods) = 'ARRAY' THEN periods END) p
),
entries AS MATERIALIZED (
    SELECT request_id, feed, period_no, period, delivery_start, delivery_end, a.key AS area, x.key AS export_area,
           -- Bare values keep their JSON spelling, in which only a number reads as a decimal.
           CASE WHEN len(members) = 0 THEN [a.value::VARCHAR, x.value::VARCHAR]
                ELSE [json_extract_string(a.value, '$.' || member) FOR member IN members]
           END AS texts,
           [TRY_CAST(regexp_replace(text, '^"?#([^"]*)"?$', '\1') AS DECIMAL(18, 6)) FOR text IN texts] AS numbers
    FROM periods,
         json_each(CASE WHEN json_type(areas) = 'OBJECT' THEN areas END) a,
         json_each(CASE WHEN json_type(exports) = 'OBJECT' THEN exports END) x
),
faults(request_id, rank, code) AS (
    SELECT request_id, 1, 'unknown_parser' FROM documents WHERE feed IS NULL
    UNION ALL SELECT request_id, 2, 'invalid_json' FROM documents WHERE body IS NULL
    UNION ALL SELECT request_id, 3, 'bad_shape' FROM documents
    WHERE json_type(body) <> 'OBJECT' OR json_type(periods) <> 'ARRAY'
    UNION ALL SELECT request_id, 3, 'bad_shape' FROM periods
    WHERE json_type(areas) <> 'OBJECT' OR json_type(exports) <> 'OBJECT'
    UNION ALL SELECT request_id, 4, 'bad_value' FROM documents
    WHERE ((body ->> 'deliveryDateCET') IS NOT NULL AND delivery_date IS NULL)
       OR ((body ->> 'updatedAt') IS NOT NULL AND updated_at IS NULL)
    UNION ALL SELECT request_id, 4, 'bad_value'
    FROM (SELECT request_id, key, json_extract_string(body, '$.' || key) AS text
          FROM documents, unnest(typed_keys) k(key))
    WHERE text IS NOT NULL AND if(key = 'version', TRY_CAST(text AS INT), TRY_CAST(text AS DECIMAL(18, 6))) IS NULL
    UNION ALL SELECT request_id, 4, 'bad_value' FROM entries
    WHERE list_count(texts) > list_count(numbers)
       OR ((period ->> 'deliveryStart') IS NOT NULL AND delivery_start IS NULL)
       OR ((period ->> 'deliveryEnd') IS NOT NULL AND delivery_end IS NULL)
    UNION ALL SELECT request_id, 5, 'missing_required' FROM documents
    WHERE delivery_date IS NULL OR (feed = 'capacity' AND (market || delivery_area || unit || updated_at) IS NULL)
    UNION ALL SELECT request_id, 5, 'missing_required' FROM entries
    WHERE delivery_start IS NULL OR (feed = 'capacity' AND delivery_end IS NULL)
    UNION ALL SELECT request_id, 6, 'duplicate_key' FROM entries
    GROUP BY request_id, delivery_start, CASE WHEN feed NOT IN ('capacity', 'flow') THEN area END
    HAVING count(*) > 1
),
-- feed_error is the verdict where the intraday feed is registered too, error where it is not.
judged AS MATERIALIZED (
    SELECT d.*, f.code AS feed_error, if(d.feed = 'intraday', 'unknown_parser', f.code) AS error,
           ifnull(n.row_count, 0)::INT AS row_count, n.measure_sum
    FROM documents d
    LEFT JOIN (SELECT request_id, arg_min(code, rank) AS code FROM faults GROUP BY ALL) f USING (request_id)
    LEFT JOIN (
        SELECT request_id, count(*) AS row_count, sum(numbers[1]) AS measure_sum FROM entries GROUP BY ALL
    ) n USING (request_id)
),
accepted AS (SELECT * FROM judged WHERE is_pending AND error IS NULL),
accepted_entries AS (SELECT * FROM entries SEMI JOIN accepted USING (request_id))
