"""Daily price series. A price table has the columns ``ticker``, ``trade_date`` and ``close_price``."""
