"""How the sources of a language differ in their use of words.

A source's use of a term depends only on how often the term occurs there: its count level. For a block
of terms, one indicator column per (source, level) times its transpose says how many terms have one level
in one source and another level in another, for all pairs of sources at once. Each of these joint tables
is then priced level by level instead of term by term. Terms of similar frequency share their levels, so
sorted blocks have few columns. All arithmetic is on integers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewright.llm.common import stored

#: A term belongs to the vocabulary of a language when so many of its documents hold it.
LEAST_DOCUMENTS = 3

#: Shares of all term occurrences are counted in units of one over this.
UNITS = 1_000_000_000

#: A task hands on its term counts when it holds so many.
COUNTS_HELD = 400_000

#: A block of several terms has at most so many indicator columns, besides two for each source.
COLUMNS = 512

#: Letters in UTF-8: A to Z become a to z, other ASCII characters a space; all else stays.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, ``n`` (occurrences) and ``n_docs``; a term may have several rows, to be summed."""

    def emit(counts: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in counts.items():
            if occurrences:
                terms = pa.array(list(occurrences), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), terms, pa.array(list(occurrences.values()), pa.int64()),
                    pa.array([documents[t] for t in occurrences], pa.int64())], ["lang", "source", "term", "n", "n_docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
                terms = text.as_py().translate(LETTERS).split()
                occurrences, documents = counts[lang, source]
                held -= len(occurrences)
                occurrences.update(terms)
                documents.update(set(terms))
                held += len(occurrences)
                if held > COUNTS_HELD:
                    yield from emit(counts)
                    counts.clear()
                    held = 0
        yield from emit(counts)

    return docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, n_docs long")


def vocabulary(docs: DataFrame) -> DataFrame:
    """lang, term, total ``n`` and, side by side, the ``sources`` that use it with their ``counts``, for every kept term."""
    by_source = term_counts(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    return by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("uses"),
    ).filter(F.col("n_docs") >= LEAST_DOCUMENTS).select(
        "lang", "term", "n", F.col("uses.source").alias("sources"), F.col("uses.n").alias("counts"))


def level_products(term: np.ndarray, source: np.ndarray, count: np.ndarray, n_terms: int, sizes: list[int]) -> Iterator[np.ndarray]:
    """Divergence of every source (row) from every other (column), summed over blocks of terms.

    ``term``, ``source`` and ``count`` list the occurring (term, source) pairs in term order; ``sizes`` has
    the denominator of each source's shares.
    """
    n_sources, base = len(sizes), int(count.max(initial=0)) + 1
    keys = source * base + count
    zero = np.arange(n_sources) * base
    columns = np.union1d(zero, keys)  # sorted: the levels of a source lie side by side, zero first
    if n_terms > 1 and len(columns) > COLUMNS + 2 * n_sources:
        half = n_terms // 2
        cut = np.searchsorted(term, half)
        yield from level_products(term[:cut], source[:cut], count[:cut], half, sizes)
        yield from level_products(term[cut:] - half, source[cut:], count[cut:], n_terms - half, sizes)
        return
    first = np.searchsorted(columns, zero)
    indicator = np.zeros((n_terms, len(columns)), np.float32)  # exact: sums stay far below 2 ** 24
    indicator[:, first] = 1
    indicator[term, first[source]] = 0
    indicator[term, np.searchsorted(columns, keys)] = 1
    joint = (indicator.T @ indicator).astype(np.int64)
    share = np.array([1 + UNITS * (level + 1) // sizes[s] for s, level in zip(*(x.tolist() for x in divmod(columns, base)))], np.int64)
    price = (share[:, None] - share[None, :]) ** 2 // share[None, :]
    yield np.add.reduceat(np.add.reduceat(joint * price, first, axis=0), first, axis=1)


def source_pairs(kept: DataFrame, sizes: dict[str, dict[str, int]]) -> DataFrame:
    """lang, source, item (another source of the language) and ``value``, their divergence over a part of the terms."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            start = 0
            for lang, run in groupby(batch.column("lang").to_pylist()):
                n = len(list(run))
                part, start = batch.slice(start, n), start + n
                names = sizes[lang]
                uses = part.column("sources")
                divergence = level_products(
                    pc.list_parent_indices(uses).to_numpy(), pc.index_in(uses.flatten(), pa.array(names)).to_numpy().astype(np.int64),
                    part.column("counts").flatten().to_numpy(), n, list(names.values()))
                totals[lang] = sum(divergence, totals.get(lang, 0))
        for lang, values in totals.items():
            names = list(sizes[lang])
            for i, source in enumerate(names):
                yield pa.RecordBatch.from_pydict(
                    {"lang": [lang] * len(names), "source": [source] * len(names), "item": names, "value": values[i]})

    return kept.sortWithinPartitions("lang", "n").select("lang", "sources", "counts").mapInArrow(
        multiply, "lang string, source string, item string, value long")


def share(count: str, size: str):
    """A term's share of a source's occurrences, in units; decimals, since the product outgrows a long."""
    return F.expr(f"1 + cast({UNITS} as decimal(10, 0)) * cast({count} + 1 as decimal(20, 0)) div {size}")


def source_divergence(docs: DataFrame, top_terms: int = 200) -> DataFrame:
    """For every (lang, source) group its divergence from the language's other sources and its most telling terms.

    Returns lang, source, part, item, value and rank. Part ``pair`` has one row for each other source, ``term``
    the ``top_terms`` terms that the group uses more than its language does. Null lang, source and text count
    as empty; a group without terms is compared like any other, and one in a language without a vocabulary
    has value 0. Repeated rows count each time. A table without rows gives no rows.

    The result has a row for every two sources of a language, so the list of groups is small wherever the
    result can be stored at all; it travels to the tasks.
    """
    filled = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = stored(vocabulary(filled), "vocabulary")
    uses = kept.select("lang", "term", "n", F.explode(F.arrays_zip("sources", "counts")).alias("use")).select(
        "lang", "term", "n", F.col("use.sources").alias("source"), F.col("use.counts").alias("count"))
    languages = kept.groupBy("lang").agg(F.sum("n").alias("lang_n"), F.count(F.lit(1)).alias("terms"))
    used = uses.groupBy("lang", "source").agg(F.sum("count").alias("source_n"))
    groups = stored(filled.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(languages, "lang", "left").select(
        "lang", "source", (F.coalesce("source_n", F.lit(0)) + F.col("terms")).alias("source_size"),
        (F.col("lang_n") + F.col("terms")).alias("lang_size")), "source_groups")
    sizes = defaultdict(dict)
    for row in groups.filter("source_size is not null").orderBy("lang", "source").collect():
        sizes[row.lang][row.source] = row.source_size

    others = groups.select("lang", F.col("source").alias("item"), F.lit(0).cast("long").alias("value"))
    pairs = source_pairs(kept, dict(sizes)).unionByName(groups.select("lang", "source").join(others, "lang")).filter(
        "source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    best = [F.desc("value"), "item"]
    pairs = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*best)))

    terms = uses.join(F.broadcast(groups), ["lang", "source"]).withColumns(
        {"p": share("count", "source_size"), "q": share("n", "lang_size")}).filter("p > q").select(
        "lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"), (F.spark_partition_id() % 16).alias("salt"))
    # The best terms of each task, then of some tasks together, then of all: no task sees a large source whole.
    for keys in (["lang", "source", "salt"], ["lang", "source"]):
        terms = terms.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).filter(F.col("rank") <= top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(terms.withColumn("part", F.lit("term")).select(columns))
