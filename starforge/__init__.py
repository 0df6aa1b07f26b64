"""starforge: load delimited payment feeds into a star-schema warehouse with Spark.

The package turns two headerless ``;``-separated feeds, payments and
chargebacks, into a star of four dimensions (time, currency, gateway, payment
method) and two facts, and answers reporting questions over that star.

Layout:

* ``functions``  column expressions (compact dates, codebooks, lengths, bands)
* ``sources``    feed specs, table readers, landed-line parsing, file ledgers, JDBC
* ``operators``  DataFrame-to-DataFrame building blocks (validation, keys,
                 dimensions, facts, quality checks, chargeback matching)
* ``plans``      complete jobs and reports, each a function of
                 ``(spark, tables_dir)`` that returns a lazy DataFrame
* ``streaming``  Structured Streaming forms of ingestion and loading
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Grouped-map and stateful helpers run in executor Python processes, which
    need not have the package installed; pickling the package's functions by
    value carries their code with each task instead.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
