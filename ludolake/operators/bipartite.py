"""Message passing over the edges of a bipartite graph."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    first,
    lit,
    pmod,
    sequence,
    xxhash64,
)

EDGES_PER_PARTITION = 100_000


def degree_column_name(node_col: str) -> str:
    """Return the name of the column that holds a node's degree."""
    return f"{node_col}_degree"


@dataclass(frozen=True)
class PartitionedEdges:
    """Cached edges partitioned by their ``source`` node; see :func:`flow`."""

    edges: DataFrame
    source: str
    target: str
    parts: Column | None

    def send(self, amounts: DataFrame) -> DataFrame:
        """Distribute each source's ``amount`` evenly across its edges and sum by target.

        The input and output DataFrames both have node, degree and amount columns.
        """
        join_keys = [self.source]
        if self.parts is not None:
            amounts = amounts.withColumn(
                "part", explode(sequence(lit(0), self.parts - 1))
            )
            join_keys.append("part")
        share = col("amount") / col(degree_column_name(self.source))
        shares = amounts.select(*join_keys, share.alias("share"))
        messages = self.edges.join(shares.hint("merge"), join_keys)
        return messages.groupBy(self.target).agg(
            first(degree_column_name(self.target)).alias(
                degree_column_name(self.target)
            ),
            F.sum("share").alias("amount"),
        )


@contextmanager
def flow(
    edges: DataFrame,
    source: str,
    target: str,
    edges_per_part: int = EDGES_PER_PARTITION,
) -> Iterator[PartitionedEdges]:
    """Partition, sort and cache distinct edges once for reuse by :meth:`PartitionedEdges.send`.

    Each edge must have both its nodes and their degrees (see :func:`degree_column_name`).
    A source with more than ``edges_per_part`` edges is salted to spread it across tasks.
    """
    partition_keys, n_salt_buckets = [source], None
    if not edges.filter(col(degree_column_name(source)) > edges_per_part).isEmpty():
        n_salt_buckets = ceil(col(degree_column_name(source)) / edges_per_part)
        edges = edges.withColumn("part", pmod(xxhash64(target), n_salt_buckets))
        partition_keys.append("part")
    n_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    projected_edges = edges.select(*partition_keys, target, degree_column_name(target))
    cached_edges = (
        projected_edges.repartition(n_partitions, *partition_keys)
        .sortWithinPartitions(*partition_keys)
        .persist()
    )
    try:
        cached_edges.count()
        yield PartitionedEdges(cached_edges, source, target, n_salt_buckets)
    finally:
        cached_edges.unpersist()
