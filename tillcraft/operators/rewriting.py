"""Column updates with per-column change counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def rewrite(
    df: DataFrame, updates: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Replace columns. Once the DataFrame is written, the observation holds the number of changed rows per column.

    The counts are collected during the write, avoiding a second scan or a join between the old and new data.
    """
    change_flags = {
        f"_changed_{name}": ~value.eqNullSafe(F.col(name))
        for name, value in updates.items()
    }
    change_counts = [
        F.count_if(flag).alias(name)
        for name, flag in zip(updates, change_flags, strict=True)
    ]
    observation = Observation()
    return (
        df.withColumns({**change_flags, **updates})
        .observe(observation, *change_counts)
        .drop(*change_flags),
        observation,
    )
