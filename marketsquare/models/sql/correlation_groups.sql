-- uses: watchlist_correlations
WITH RECURSIVE links AS (
    SELECT unnest([ticker_a, ticker_b]) AS ticker, unnest([ticker_b, ticker_a]) AS neighbour
    FROM watchlist_correlations WHERE correlation >= 0.7
), reach(ticker, other) AS (
    SELECT symbol, symbol FROM watchlist_symbols
    UNION
    SELECT reach.ticker, neighbour FROM reach JOIN links ON links.ticker = other
)
SELECT ticker, min(other) AS group_ticker, count(*) AS group_size FROM reach GROUP BY ticker
