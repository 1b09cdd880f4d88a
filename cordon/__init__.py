"""cordon: Spark jobs that measure how a congestion toll changed trips, fares, pay and waits.

Packages: ``functions`` (column expressions), ``operators`` (DataFrame transformations),
``sources`` (raw and stored tables), ``streaming`` (incremental ingest and validation) and
``plans`` (runnable jobs over a landing root). Settings live in ``cordon.config``.
"""

__version__ = "0.1.0"
