"""Connected components over links, and comparing the members of groups of any size.

Links are always written as a few rows for each member, never as all pairs of a group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.sinks import cut_lineage


def smallest_linked(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to count - 1, the smallest node reachable over the links left[i] - right[i]."""
    root = np.arange(count)
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[left] != root[right]
        left, right = left[open_], right[open_]
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked id with the smallest id that it reaches.

    links has columns a and b (long); repeated links, links from an id to itself and either
    order are fine, and links with a null end are ignored. Returns id and component_id for
    every id that has a link to another one; an empty input gives an empty table.

    Each round hangs the larger neighbours of every id on its smallest neighbour and then the
    smaller ones, so that chains halve and a star is done in one round. Rounds are written to
    the shared work folder, which keeps plans short and lets lost work be read again.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = cut_lineage(links, "links")
    state = _fingerprint(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        larger = larger.where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = cut_lineage(smaller.where("a <> b").distinct(), "links")
        before, state = state, _fingerprint(links)
        if state == before:
            break
    ids = links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return ids.union(links.select("b", "b").distinct())


def _fingerprint(links: DataFrame) -> tuple[int, int, int]:
    row = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a))")).first()
    return row[0], row[1] or 0, row[2] or 0


def pair_up_blocks(rows: DataFrame, keys: list[str], spread: str, block_rows: int) -> DataFrame:
    """Split groups so that any two members of a group still meet in one small group.

    A group of up to block_rows rows stays whole. A larger one is dealt into blocks by the hash
    of the column spread, and each block is paired with each block. Adds the columns block
    (own), first and second (the pair to meet in): group by keys, first and second, then compare
    within the group if first = second, else only across the two blocks.
    """
    blocks = rows.groupBy(*keys).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    rows = rows.join(blocks.where("blocks > 1"), keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("block", F.expr(f"int(pmod(xxhash64({spread}), blocks))"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}).drop("blocks", "other")
