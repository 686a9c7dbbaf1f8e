"""A register of municipalities, kept by the same monthly merge as the master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yubinflow.operators.merge import merge_rows

CODE = ["local_government_code"]
NAMES = ["prefecture_katakana", "city_katakana", "prefecture", "city"]


def merge_files(lines: DataFrame, files: list[str], key: list[str], values: list[str], on_duplicate: str = "last") -> DataFrame:
    """Merge files in the given order into a register that starts empty.

    ``lines`` are parsed feed lines with ``file_name`` and ``line_no``.  A row has
    ``key``, ``values``, ``first_file`` (the first file with the key) and
    ``changed_file`` (the last later one that changed a value, or NULL).  With
    ``on_duplicate="error"``, a file with two lines for one existing row raises
    :class:`~yubinflow.operators.merge.MergeConflict`.

    Each step is checkpointed, as the next one reads it twice.
    """
    names = [F.lit(None).cast("string").alias(c) for c in ("first_file", "changed_file")]
    register = lines.select(*key, *values, *names).limit(0)
    for name in files:
        register = merge_rows(
            register,
            lines.where(F.col("file_name") == name),
            key,
            values,
            on_duplicate=on_duplicate,
            on_insert={"first_file": F.lit(name)},
            on_change={"changed_file": F.lit(name)},
        ).checkpoint(eager=True)
    return register
