-- uses: download_bars
SELECT download_id, bar_no, trade_date, ticker, close_price FROM download_bars
