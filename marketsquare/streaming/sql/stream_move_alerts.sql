-- uses: finite_quotes
WITH RECURSIVE in_order AS (
    SELECT *, row_number() OVER feed AS quote_no
    FROM finite_quotes WHERE price > 0
    WINDOW feed AS (PARTITION BY symbol ORDER BY published_at, tick_id)
    QUALIFY quote_time = max(quote_time) OVER feed
), anchors(symbol, quote_no, price, anchor_price) AS (
    SELECT symbol, min(quote_no), arg_min(price, quote_no), NULL::DOUBLE FROM in_order GROUP BY symbol
    UNION ALL
    SELECT anchors.symbol, min(later.quote_no), arg_min(later.price, later.quote_no), anchors.price
    FROM anchors JOIN in_order AS later ON later.symbol = anchors.symbol AND later.quote_no > anchors.quote_no
    WHERE abs(later.price / anchors.price - 1) > 0.050000001
    GROUP BY anchors.symbol, anchors.price
)
SELECT tick_id, symbol, quote_time, price, anchor_price, price / anchor_price - 1 AS price_move
FROM anchors JOIN in_order USING (symbol, quote_no, price) WHERE anchor_price IS NOT NULL
