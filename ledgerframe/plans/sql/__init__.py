"""Independent SQL statements of what the reports return, one ``<report>.sql`` file each.

They are written for DuckDB over the eight ledger tables registered as views under
their own names, in a different form from the Spark plans (correlated subqueries
and plain aggregates instead of bucketed range joins), and serve as test oracles.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def statements() -> dict[str, str]:
    """Report name to SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for f in sorted(os.listdir(_HERE)):
        if f.endswith(".sql"):
            with open(os.path.join(_HERE, f)) as fh:
                out[f[:-4]] = fh.read()
    return out
