"""Documents cut into shards: minimax contiguous partition of atomic groups.

Documents with equal texts form a group that no cut may split. Groups are put
in the order of a hash and gathered into atomic units, whose sizes are all that the
driver sees; their number depends on the number of shards alone. It searches the smallest capacity at which
a greedy pass over the units fits the shards, and cuts there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import running_total

#: Least number of atomic units, and the least number for each shard. They bound what reaches the driver.
UNITS = 1 << 16
SHARD_UNITS = 256
#: Rows that are numbered together.
CELL_ROWS = 1_000


def assign_shards(docs: DataFrame, n_shards: int, group: Column, size: Column, id_col: str = "doc_id") -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    Rows of equal ``group`` share a shard; null is a group like any other. The
    largest shard is as small as any contiguous cut of the units allows. With
    fewer units than shards some shards stay empty. Columns of ``docs`` with
    the names of the new ones are replaced.
    """
    unit = F.pmod(F.xxhash64(group), F.lit(max(UNITS, SHARD_UNITS * n_shards))).cast("int")
    rows = docs.drop("size", "shard", "slot").withColumns({"size": size.cast("long"), "_unit": unit})
    units = rows.groupBy("_unit").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).orderBy("_unit").collect()
    cuts = minimax_cuts(np.array([u["bytes"] for u in units], dtype=np.int64), n_shards)
    shards = np.searchsorted(cuts, np.arange(len(units)), side="right")
    plan = docs.sparkSession.createDataFrame(
        [(u["_unit"], int(s), 1 + u["rows"] // CELL_ROWS) for u, s in zip(units, shards)],
        "_unit int, shard int, _cells long")
    # The plan has a row for each unit.
    placed = rows.join(F.broadcast(plan), "_unit").withColumn(
        "_cell", F.struct("_unit", F.pmod(F.xxhash64(id_col), "_cells").alias("part")))
    numbered = running_total(placed, ["shard"], "_cell", [id_col, "size"], F.lit(1), "slot")
    return numbered.drop("_unit", "_cells", "_cell")


def minimax_cuts(sizes: np.ndarray, n_shards: int) -> np.ndarray:
    """Where shards 1, 2, ... begin: contiguous runs whose largest sum is the smallest possible.

    Within that capacity each run is ended near an equal share of what is
    left, rather than filled up, so that the last shards are not left empty.
    """
    ends = np.concatenate([[0], np.cumsum(sizes)])
    reach = lambda start, capacity: int(np.searchsorted(ends, ends[start] + capacity, side="right")) - 1

    def fits(capacity: int, start: int = 0, shards: int = n_shards) -> bool:
        for _ in range(shards):
            start = reach(start, capacity)
        return start == len(sizes)

    low, high = int(max(sizes, default=0)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)

    # The earliest start of each shard from which the shards after it still take all the rest.
    earliest, start = [len(sizes)], len(sizes)
    for _ in range(n_shards - 1):
        start = int(np.searchsorted(ends, ends[start] - low))
        earliest.append(start)
    cuts, start = [], 0
    for shard in range(1, n_shards):
        share = _share(sizes[start:], n_shards - shard + 1)
        nearest = int(np.searchsorted(ends, ends[start] + share))
        if nearest > start + 1 and ends[nearest - 1] + ends[min(nearest, len(sizes))] > 2 * (ends[start] + share):
            nearest -= 1
        start = min(max(nearest, earliest[n_shards - shard]), reach(start, low))
        cuts.append(start)
    return np.array(cuts, dtype=np.int64)


def _share(sizes: np.ndarray, shards: int) -> float:
    """An equal share for shards that hold no unit above it."""
    total, large = float(sizes.sum()), np.sort(sizes)[::-1]
    for size in large[:shards - 1]:
        if size <= total / shards:
            break
        total, shards = total - size, shards - 1
    return total / shards
