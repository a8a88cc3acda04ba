"""Registry of named queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketsquare.complaints import queries as complaints
from marketsquare.models import queries as models
from marketsquare.plans import queries as plans
from marketsquare.prices import queries as prices
from marketsquare.quotes import queries as quotes
from marketsquare.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, prices, quotes, complaints, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
