"""Helpers shared by operators: lineage cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame

def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from the saved copy.

    Used inside iterative jobs so plans do not grow with the number of rounds; the copy
    survives the loss of executors, unlike a local checkpoint.
    """
    from tickwise.session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
