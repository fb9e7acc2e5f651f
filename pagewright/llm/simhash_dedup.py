"""Near-duplicate documents by SimHash, with candidates from the pigeonring principle.

Two fingerprints at most ``d`` bits apart, cut into ``d + 1`` segments laid in a ring, have a
start from which every chain of ``k`` segments differs in at most ``k * d // (d + 1)`` bits:
the first segment is equal, the first two differ in one bit at most, and so on. The first two
budgets make an exact join key -- the first segment and one half of the second -- and the rest
prune the candidates before the full distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.llm.common import ascii_lower, stored
from pagewright.llm.components import connected_components
from pagewright.llm.pigeonring import START_BIT, ring_keys, segments

#: Fingerprints of one key are compared in blocks of about this many, each pair of blocks on its own.
BLOCK = 4096

WORD = regex.compile(rb"[^\x20\x09-\x0D]+")


def simhash(text: str, shingle: int) -> int:
    """Bits set in over half the XXH64 hashes (seed 42) of the text's word shingles; 0 without words."""
    found = WORD.findall(text.encode("utf-8"))
    if not found:
        return 0
    joined, n = b" ".join(found), min(shingle, len(found))
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = np.concatenate([[0], ends[:-1]])[: len(found) - n + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, (ends[n - 1:] - 1).tolist())], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and ``bits``, the 64-bit SimHash of each text (signed long) after lower-casing A-Z."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t or "", shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", hashed(ascii_lower("text")).alias("bits"))


def near(a: np.ndarray, b: np.ndarray, start: np.ndarray, distance: int) -> np.ndarray:
    """Which pairs keep every chain budget from their start segment, and the full distance."""
    differ = a ^ b
    ok = np.ones(len(a), bool)
    cuts = segments(distance + 1)
    total = np.zeros(len(a), np.uint8)
    masks = np.array([((1 << width) - 1) << low for low, width in cuts], np.uint64)
    for k in range(1, distance + 2):
        total = total + np.bitwise_count(differ & masks[(start + k - 1) % len(cuts)])
        ok &= total <= k * distance // (distance + 1)
    return ok


def link_block(cell: np.ndarray, start: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links within each cell: every linked fingerprint with its group's first.

    Rows come sorted by cell. The rows ``lag`` places apart are compared together for all cells, and
    a link is forgotten once its two groups are joined, so memory stays in proportion to the rows.
    """
    n = len(bits)
    root, last = np.arange(n), np.searchsorted(cell, cell, side="right")
    active, lag = np.arange(n), 1
    while len(active := active[active + lag < last[active]]):
        a = active[near(bits[active], bits[active + lag], start[active], distance)]
        b = a + lag
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while not np.array_equal(root, up := root[root]):
                root = up
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
        lag += 1
    linked = np.flatnonzero(root != np.arange(n))
    return bits[linked], bits[root[linked]]


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join every two of the distinct ``bits`` at most ``distance`` apart, directly or in steps."""
    keyed = distinct.select("bits", F.explode(ring_keys(F.col("bits"), distance)).alias("key"))
    shared = keyed.groupBy("key").count().filter("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    # Every two blocks of a key meet in one cell; a key of one block is one cell.
    cells = keyed.join(shared, "key").select("key", "bits", blocks.alias("blocks")).withColumn("mine", mine).select(
        "key", "bits", "mine", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "blocks",
    ).filter("mine != other or blocks = 1").select(
        F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other")).alias("cell"),
        F.shiftright("key", START_BIT).cast("long").alias("start"), "bits")
    schema = "a long, b long"

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, np.int64)] * 3

        def linked(cell, start, bits):
            a, b = link_block(cell, start, bits.view(np.uint64), distance)
            return pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

        for batch in batches:
            kept = [np.concatenate([k, np.asarray(c)]) for k, c in zip(kept, batch.columns)]
            whole = int(np.searchsorted(kept[0], kept[0][-1])) if len(kept[0]) else 0  # the last cell may go on
            if whole:
                yield linked(*(k[:whole] for k in kept))
                kept = [k[whole:] for k in kept]
        if len(kept[0]):
            yield linked(*kept)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, schema).distinct()


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: doc_id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits, and
    component_id is the smallest doc_id that links lead to, the document's own included. A null,
    empty or blank text has fingerprint zero and is linked like any other. Rows that repeat a
    doc_id are all returned; a component without any doc_id has a null component_id.
    """
    prints = stored(fingerprints(docs, shingle), "simhash_fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    if distance:
        groups = connected_components(near_links(distinct, distance))
        distinct = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
            "component", F.coalesce("component", "bits"))
    else:
        distinct = distinct.withColumn("component", F.col("bits"))
    smallest = distinct.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = distinct.join(smallest, "component").select("bits", "component_id")
    return prints.join(ids, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id.

    Rows are told apart by doc_id and text, so texts that share a doc_id are judged each on its own, and of rows
    that repeat both one stays. Rows without a doc_id stay, since no group names them.
    """
    row = F.struct("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    named = docs.filter("doc_id is not null").select(F.struct(*docs.columns).alias("doc"), "text", row.alias("row"))
    kept = simhash_groups(named.select(F.col("row").alias("doc_id"), "text"), shingle, distance).filter(
        "doc_id = component_id").select(F.col("doc_id").alias("row")).distinct()
    left = named.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
    return left.unionByName(docs.filter("doc_id is null"))
