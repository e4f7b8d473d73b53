"""ledgerframe: Spark reports over the ledger of a blockchain-run wireless network.

The ledger is eight relational tables (blocks, accounts, rewards, oracle prices,
gateway inventory and status, street locations and chain settings). Every report
is a function from DataFrames to a DataFrame, so Catalyst plans the whole job and
the work is spread over the cluster; only scalar span bounds ever reach the driver.

Subpackages:

* ``sources``    fixed schemas, Parquet and JDBC readers, file writers.
* ``functions``  column helpers: base-unit scaling, UTC days, H3 cell decoding.
* ``operators``  reusable relational operators: block spans, range and as-of joins,
                 partition-safe writers.
* ``plans``      the reports themselves.
* ``streaming``  the incremental versions of the reward and supply reports.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
