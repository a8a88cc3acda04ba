SELECT *
FROM (VALUES ('1mo', 1), ('3mo', 3), ('6mo', 6), ('1y', 12), ('2y', 24), ('max', NULL)) AS _(lookback, n_months)
