-- Stored candles and decoded candles in one bag, tagged with their origin.
WITH d_p AS (
    SELECT * FROM feed_pages WHERE endpoint = 'klines' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
d_e AS (SELECT *, unnest(range(json_array_length(body)::BIGINT)) AS pos FROM d_p),
d AS (
    SELECT page_id, batch_id, page_no, pos::INT AS pos, symbol, 'klines' AS endpoint, period,
           epoch_us(fetched_at) // 1000 AS fetched_ms,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][0]'), '') AS BIGINT) AS open_time,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][1]'), '') AS DOUBLE) AS open,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][2]'), '') AS DOUBLE) AS high,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][3]'), '') AS DOUBLE) AS low,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][4]'), '') AS DOUBLE) AS close,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][5]'), '') AS DOUBLE) AS volume,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][6]'), '') AS BIGINT) AS close_time,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][7]'), '') AS DOUBLE) AS quote_volume,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][8]'), '') AS BIGINT) AS num_trades,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][9]'), '') AS DOUBLE) AS taker_buy_base,
           TRY_CAST(NULLIF(json_extract_string(body, '$[' || pos || '][10]'), '') AS DOUBLE) AS taker_buy_quote
    FROM d_e
)
SELECT open_time, open, high, low, close, volume, close_time, quote_volume, num_trades, taker_buy_base, taker_buy_quote, period, symbol, 'stored' AS source, NULL::BIGINT AS page_id, NULL::INT AS pos FROM klines
UNION ALL
SELECT open_time, open, high, low, close, volume, close_time, quote_volume, num_trades, taker_buy_base, taker_buy_quote, period, symbol, 'page', page_id, pos FROM d
