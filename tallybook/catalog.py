"""Registry of built-in queries, keyed by names such as ``ledger.monthly_closing_balance``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallybook.jobs import queries as jobs
from tallybook.plans.audit import queries as audit
from tallybook.plans.ledger import queries as ledger
from tallybook.plans.nodes import queries as nodes
from tallybook.plans.sales import queries as sales
from tallybook.plans.subscriptions import queries as subscriptions
from tallybook.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = {
    "subscriptions": subscriptions,
    "nodes": nodes,
    "ledger": ledger,
    "sales": sales,
    "audit": audit,
    "jobs": jobs,
    "streaming": streaming,
}


def all_queries() -> dict[str, Query]:
    """Return all public query functions by name. Each takes a session and a source directory."""
    return {
        f"{namespace}.{name}": member
        for namespace, module in _QUERY_MODULES.items()
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
