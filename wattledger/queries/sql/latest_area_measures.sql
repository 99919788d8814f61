WITH ${latest_rows}
SELECT market, delivery_date, area_code, delivery_start, delivery_end,
       price, price_index, buy_mwh, sell_mwh, flow_import, flow_export, net_pos
FROM latest_price
LEFT JOIN latest_index USING (market, delivery_date, area_code, delivery_start, delivery_end)
LEFT JOIN latest_volume USING (market, delivery_date, area_code, delivery_start, delivery_end)
LEFT JOIN (SELECT *, delivery_area AS area_code FROM latest_flow)
    USING (market, delivery_date, area_code, delivery_start, delivery_end)
