-- uses: csv_records
-- The records of the top-level CSV files that have the three columns, under loose and under exact naming.
WITH headers AS (
    SELECT file_path, exact,
           CASE WHEN exact THEN fields ELSE [lower(trim(name, E' \t\r\n')) FOR name IN fields] END AS names,
           CASE WHEN exact THEN ['Date', 'Ticker', 'Close'] ELSE ['date', 'ticker', 'close'] END AS wanted
    FROM (SELECT *, unnest([false, true]) AS exact FROM csv_records WHERE folder = 'prices' AND record_no = 0)
    WHERE file_path NOT LIKE '%/%' AND (CASE WHEN exact THEN file_path ELSE lower(file_path) END) LIKE '%.csv'
), texts AS (
    SELECT exact, file_path, record_no,
           nullif(fields[list_position(names, wanted[1])], '') AS date_text,
           nullif(fields[list_position(names, wanted[2])], '') AS ticker,
           nullif(fields[list_position(names, wanted[3])], '') AS close_text,
           trim(date_text, E' \t\r\n') AS bare_date,
           trim(close_text, E' \t\r\n') AS bare_close
    FROM csv_records JOIN headers USING (file_path)
    WHERE folder = 'prices' AND record_no > 0 AND list_has_all(names, wanted)
)
SELECT * EXCLUDE (bare_date, bare_close),
       CASE WHEN regexp_full_match(bare_date,
                '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d(:?\d\d)?)?)?')
            THEN try_strptime(bare_date[:10], '%Y-%m-%d')
            WHEN regexp_full_match(bare_date, '\d\d?/\d\d?/\d{4}') THEN try_strptime(bare_date, '%m/%d/%Y')
       END::DATE AS trade_date,
       CASE WHEN regexp_full_match(bare_close, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(bare_close AS DOUBLE))
            THEN try_cast(bare_close AS DOUBLE)
       END AS close_price
FROM texts
