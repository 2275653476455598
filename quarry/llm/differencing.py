"""Byte-balanced shards of indivisible groups by Karmarkar-Karp differencing.

Documents with equal texts form a group that stays together. A partial
partition holds the bytes of each of its parts. The two partial partitions with
the largest spread are combined again and again, the fullest part of one with
the emptiest of the other, until one is left.

Groups are first combined within hash blocks of about ``BLOCK_ROWS`` rows, however
many there are; the partial partitions of the blocks, one short row each, are then
combined by the same rule on Spark's driver.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import running_total, staged

BLOCK_ROWS = 20_000


def combine(partitions: np.ndarray) -> np.ndarray:
    """Place the parts of many partial partitions, given as (partitions, parts) sizes.

    Returns an array of the same shape with the final part that each goes to.
    """
    count, parts = partitions.shape
    if not count:
        return np.zeros((0, parts), np.int64)
    orders = np.argsort(-partitions, axis=1, kind="stable").tolist()
    sums = (-np.sort(-partitions, axis=1)).tolist()
    pairs: list[tuple[int, int]] = []
    heap = [(s[-1] - s[0], i) for i, s in enumerate(sums)]
    heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heappop(heap), heappop(heap)
        joined = [x + y for x, y in zip(sums[a], reversed(sums[b]), strict=True)]
        order = sorted(range(parts), key=joined.__getitem__, reverse=True)
        sums[a] = sums[b] = None
        pairs.append((a, b))
        orders.append(order)
        sums.append([joined[i] for i in order])
        heappush(heap, (sums[-1][-1] - sums[-1][0], len(sums) - 1))
    # From the last combination back to the first: which final part each sorted part went to.
    final = [None] * len(orders)
    final[heap[0][1]] = list(range(parts))
    for node in range(len(orders) - 1, count - 1, -1):
        a, b = pairs[node - count]
        of_sum = [0] * parts
        for place, i in enumerate(orders[node]):
            of_sum[i] = final[node][place]
        final[a], final[b], final[node] = of_sum, of_sum[::-1], None
    placed = np.empty((count, parts), np.int64)
    np.put_along_axis(placed, np.array(orders[:count]), np.array(final[:count]), axis=1)
    return placed


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every row to one of ``shards`` shards of nearly equal bytes, equal texts together.

    Returns the id column, ``size`` (UTF-8 bytes plus 1), ``text_crc32``,
    ``shard`` and ``slot``, the row's place in its shard from 0 by id. A NULL
    text counts as empty. A group larger than a shard's fair share fills one
    shard by itself; the others stay even.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text).alias("_group")
    )
    rows = staged(rows, "sizes")
    blocks = rows.count() // BLOCK_ROWS + 1
    groups = rows.groupBy("_group").agg(F.sum("size").alias("bytes")).withColumn("block", F.pmod(F.xxhash64("_group"), F.lit(blocks)).cast("int"))

    def within_block(of_block: pd.DataFrame) -> pd.DataFrame:
        of_block = of_block.sort_values("_group")
        alone = np.zeros((len(of_block), shards), np.int64)
        alone[:, 0] = of_block["bytes"]
        return of_block.assign(part=combine(alone)[:, 0])

    parts = staged(groups.groupBy("block").applyInPandas(within_block, "_group string, bytes long, block int, part int"), "parts")
    totals = parts.groupBy("block", "part").agg(F.sum("bytes").alias("bytes")).toPandas()  # at most blocks x shards rows
    table = totals.pivot_table(index="block", columns="part", values="bytes", fill_value=0).reindex(columns=range(shards), fill_value=0).sort_index()
    placed = combine(table.to_numpy(np.int64))
    where = [(int(b), p, int(placed[i, p])) for i, b in enumerate(table.index) for p in range(shards)]
    where = docs.sparkSession.createDataFrame(where, "block int, part int, shard int")
    sharded = rows.join(parts.join(F.broadcast(where), ["block", "part"]).select("_group", "shard"), "_group")
    order = [id_col, "text_crc32", "size"]
    return running_total(sharded.drop("_group"), ["shard"], order, F.lit(1), "slot").select(id_col, "size", "text_crc32", "shard", "slot")
