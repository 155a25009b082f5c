"""Every job by name, for the command-line runner."""

from __future__ import annotations

import inspect

from salesmart.plans import bi, eda, elt, etl, incremental, insights, kpi, reports, sql_queries

_MODULES = (etl, sql_queries, elt, eda, kpi, bi, reports, incremental, insights)


def jobs() -> dict:
    """Public functions of the job modules taking (spark, root) and nothing else required."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            runnable = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "root"] and runnable:
                found[name] = fn
    return found
