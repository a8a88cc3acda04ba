-- uses: finite_quotes
WITH timed AS (
    SELECT *, epoch_us(quote_time)::HUGEINT - min(epoch_us(quote_time)) OVER () AS elapsed FROM finite_quotes
), placed AS (
    SELECT tick_id, symbol, (1600 * elapsed // (max(elapsed) OVER () + 1))::BIGINT AS pixel, quote_time, price
    FROM timed
)
SELECT * FROM placed
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY symbol, pixel ORDER BY quote_time, tick_id),
    row_number() OVER (PARTITION BY symbol, pixel ORDER BY quote_time DESC, tick_id DESC),
    row_number() OVER (PARTITION BY symbol, pixel ORDER BY price, quote_time, tick_id),
    row_number() OVER (PARTITION BY symbol, pixel ORDER BY price DESC, quote_time, tick_id)
)
