"""Joining facts to dimensions that are derived from the data.

A dimension built from the facts (distinct locations, latest fetches) grows
with the input, so it is broadcast only after its size has been checked.
The dimension is computed once into a reliable checkpoint when the session
names a checkpoint folder (otherwise its plan runs again inside the join),
counted, and broadcast when it holds at most `max_broadcast_rows` rows.
Beyond that it is a shuffle join on the keys, where adaptive execution
splits skewed keys.  Nothing is left in the session's cache, so a long
session does not slow down matching new plans against cached ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 100 MB for the narrow dimension rows joined here.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def checkpoint_dir(spark) -> str | None:
    """The session's shared checkpoint folder, if it names one."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        spark.sparkContext.setCheckpointDir(folder)
    return folder or None


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into the session's checkpoint folder for several
    uses; without a checkpoint folder each use runs its plan."""
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df


def join_dimension(facts: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "left",
                   max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Join `facts` to `dim` on equal `on` keys, broadcasting `dim` only when
    its checked row count is at most `max_broadcast_rows`."""
    dim = materialize(dim)
    if dim.count() <= max_broadcast_rows:
        dim = F.broadcast(dim)
    return facts.join(dim, list(on), how)
