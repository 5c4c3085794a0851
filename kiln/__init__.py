"""kiln: turn labelled tables into training-ready data and fit a linear head, all on Spark.

The library is a set of ``DataFrame -> DataFrame`` and ``Column -> Column`` functions:

* ``kiln.functions``  Column expressions (keyed randomness, scoring math, tensor checks).
* ``kiln.sources``    readers and writers (labelled tables, dataset caches, image decoding).
* ``kiln.operators``  DataFrame operators (labels, splits, feeds, images, metrics, training).
* ``kiln.plans``      whole jobs over a folder of tables, each a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle kiln functions by value, so Python workers need no installed copy of the package."""
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_by_value()
