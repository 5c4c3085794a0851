"""Whole jobs over a folder of Parquet tables. Each job is a function ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds one ``<name>.parquet`` per table (``labeled_photos``, ``photo_features``,
``head_weights``, ``tuning_trials``, ``step_scores``). Jobs compose the operators in
``kiln.operators`` with the standard settings of the transfer-learning workflow:
seed 12345, a 0.9/0.1 split, batch size 32, 5 epochs, 2 workers, rate 0.001 and momentum 0.9.
"""

from __future__ import annotations


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
