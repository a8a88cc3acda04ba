"""Vendor market data (intraday quotes and downloaded snapshots) and the fetch runs that request it."""
