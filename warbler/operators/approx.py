"""Approximate distinct counts and heavy hitters with stated error bounds.

``approx_distinct``: HyperLogLog++ (``approx_count_distinct``). Each task ships a
fixed-size sketch, never the distinct values themselves.

``approx_top_counts``: the k most frequent keys with every estimate within
``epsilon * N`` of the exact count (N = number of input rows), and every row
counted. Each task counts its own keys exactly, then sends on only the keys whose
local count exceeds ``epsilon`` times its own row count, plus its local top k.
What a task drops for a key is at most ``epsilon * N_task``, so summed over all
tasks an estimate is short by at most ``epsilon * N``, and never over. A key whose
exact count exceeds ``epsilon * N`` survives in at least one task. The shuffle
then carries at most ``1/epsilon + k`` rows per task, instead of one row per
distinct key per task as an exact count does on a long-tailed key set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warbler.operators.ranking import top_k

# Number of per-batch count tables a task holds before folding them into one.
_FOLD_EVERY = 32


def approx_distinct(df: DataFrame, column: str, out: str, rsd: float = 0.01) -> DataFrame:
    """One row: ``out``, the estimated number of distinct values of ``column``.

    ``rsd`` is the relative standard deviation of the estimate.
    """
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias(out))


def _local_heavy_keys(key: str, epsilon: float, k: int):
    """The per-task step: exact local counts with Arrow's C++ kernels, then pruning.

    Built in a factory so it ships to executors by value.
    """

    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        def fold(tables):
            merged = pa.concat_tables(tables).group_by(key).aggregate([("n", "sum")])
            return merged.rename_columns(["n" if c == "n_sum" else c for c in merged.column_names])

        tables = []
        rows = 0
        for batch in batches:
            rows += batch.num_rows
            counted = pc.value_counts(batch.column(0))
            tables.append(pa.table({key: counted.field("values"), "n": counted.field("counts")}))
            if len(tables) >= _FOLD_EVERY:
                tables = [fold(tables)]
        if not tables:
            return
        counts = fold(tables)
        keep = pc.greater(counts.column("n"), epsilon * rows)
        top = pc.select_k_unstable(counts, k, [("n", "descending")])
        in_top = pc.is_in(pa.array(range(counts.num_rows)), value_set=top)
        kept = counts.filter(pc.or_(keep, in_top))
        yield pa.RecordBatch.from_arrays(
            [kept.column(key).combine_chunks(), kept.column("n").cast(pa.int64()).combine_chunks()],
            names=[key, "local_count"],
        )

    return run


def approx_top_counts(
    df: DataFrame, key: str, k: int = 10, epsilon: float = 0.001, count_col: str = "estimated_count"
) -> DataFrame:
    """The k keys with the highest estimated counts, estimates within ``epsilon * N``.

    Ties among estimates are broken by key, so the output is deterministic.
    """
    key_type = df.schema[key].dataType.simpleString()
    local = df.select(key).where(F.col(key).isNotNull()).mapInArrow(
        _local_heavy_keys(key, epsilon, k), f"{key} {key_type}, local_count bigint"
    )
    estimates = local.groupBy(key).agg(F.sum("local_count").alias(count_col))
    return top_k(estimates, k, [F.desc(count_col), F.asc(key)])
