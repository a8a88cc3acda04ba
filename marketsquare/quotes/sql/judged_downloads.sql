SELECT *, upper(trim(symbol, E' \t\r\n')) AS ticker,
       CASE WHEN ticker = '' THEN 'blank_symbol'
            WHEN len(bars) = 0 THEN 'empty'
            WHEN NOT list_has_any(column_names, ['Date', 'Datetime']) THEN 'no_time_column'
            WHEN NOT list_has_any(column_names, ['Close', 'Adj Close']) THEN 'no_close_column'
       END AS problem
FROM (SELECT DISTINCT ON (download_id) * FROM downloads)
