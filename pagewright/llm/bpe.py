"""Byte-pair encoding with a segment tree over the ranks of adjacent pairs.

Each leaf of the tree holds the merge rank of a symbol and its right neighbour. The root
is the lowest rank, leftmost on ties: the next merge. A merge changes three leaves, so
each costs logarithmic time and a word of any length is encoded without rescanning it.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: Results that each memory of a Python worker holds in its newer half, of about 200 bytes each.
REMEMBERED = 300_000

#: Results for longer keys are not remembered.
LONGEST = 40

#: A task hands its results on when they hold so many tokens.
TOKENS_HELD = 500_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    letters = {b: chr(b) for b in shown}
    hidden = (b for b in range(256) if b not in letters)
    return [c for _, c in sorted((letters | {b: chr(256 + i) for i, b in enumerate(hidden)}).items())]


class Recent(dict):
    """Remembers what ``make`` gave for the keys met lately.

    When the newer half is full, the older half is forgotten, which costs time but changes no result.
    """

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class WordTokenizer:
    """A byte-level BPE vocabulary that lower-cases text, drops white space and marks word ends."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (self.vocab | self.special).items()}
        self.ranks: dict[int, int] = {}  # left id << 20 | right id -> rank
        self.merged: list[int] = []  # rank -> id of the merged symbol
        for pair in model["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[self.vocab[left] << 20 | self.vocab[right]] = len(self.merged)
            self.merged.append(self.vocab[left + right])
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.find_words = regex.compile(pattern.replace("\\s", "\\p{White_Space}")).findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.normalize = Tokenizer.from_file(file).normalizer.normalize_str
        self.inner = [self.vocab.get(c) for c in byte_letters()]  # byte -> its symbol
        self.final = [self.vocab.get(c + self.end) for c in byte_letters()]  # the same at a word's end
        self.words = Recent(self.encode_word)
        self.pieces = Recent(self.encode_piece)

    def forget(self) -> None:
        """Free the memory of all remembered results."""
        for recent in (self.words, self.pieces):
            recent.clear()
            recent.older = {}

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to a list of symbols, lowest rank first, leftmost on ties."""
        n, rank, merged = len(ids), self.ranks.get, self.merged
        if n < 2:
            return ids
        never = len(merged) * n
        # Leaf i holds rank * n + i of the pair that starts at symbol i, so the smallest leaf is the next merge.
        size = 1 << (n - 2).bit_length()
        pairs = map(rank, [left << 20 | right for left, right in zip(ids, ids[1:])])
        level = [never if r is None else r * n + i for i, r in enumerate(pairs)]
        level += [never] * (size - len(level))
        levels = [level]
        while len(level) > 1:
            level = list(map(min, level[::2], level[1::2]))
            levels.append(level)
        tree = [never]
        for level in reversed(levels):
            tree += level
        after, before = list(range(1, n + 2)), list(range(-1, n))
        while tree[1] < never:
            r, i = divmod(tree[1], n)
            gone = after[i]
            right, left = after[gone], before[i]
            ids[i], ids[gone] = merged[r], -1
            after[i], before[right] = right, i
            for k, pair in (
                (gone, None),
                (i, rank(ids[i] << 20 | ids[right]) if right < n else None),
                (left, rank(ids[left] << 20 | ids[i]) if left >= 0 else None),
            ):
                if k < 0 or k > n - 2:
                    continue
                value = never if pair is None else pair * n + k
                k += size
                while tree[k] != value:
                    tree[k] = value
                    if k == 1:
                        break
                    other = tree[k ^ 1]
                    value = value if value < other else other
                    k >>= 1
        return [x for x in ids if x >= 0]

    def encode_word(self, word: str) -> bytes:
        """The ids of one word, as int32 bytes."""
        data = word.encode("utf-8")
        symbols = [self.inner[b] for b in data[:-1]]
        symbols.append(self.final[data[-1]])
        return array("i", self.merge([s for s in symbols if s is not None])).tobytes()

    def encode_piece(self, piece: str) -> bytes:
        """The ids of text without a space: no word or normal form reaches across one."""
        words = self.find_words(piece.lower() if piece.isascii() else self.normalize(piece))
        return self.words[words[0]] if len(words) == 1 else b"".join([self.words[w] for w in words])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; the vocabulary's special strings in it become their own ids."""
        out = []
        for part in self.specials.split(text) if self.special else (text,):
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
            else:
                out += map(self.pieces.__getitem__, part.split(" "))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids) -> str:
        """The strings of the tokens, word-end marks included, joined by spaces."""
        return " ".join([self.strings[i] for i in ids if i in self.strings])


@lru_cache(maxsize=2)
def _tokenizer(name: str) -> WordTokenizer:
    """The tokenizer of a file that Spark has sent to the executors, built once per Python worker."""
    return WordTokenizer(SparkFiles.get(name))


def _send(spark: SparkSession, vocabulary: str) -> str:
    spark.sparkContext.addFile(vocabulary)
    return vocabulary.rsplit("/", 1)[-1]


def encode_texts(docs: DataFrame, vocabulary: str, keep: list[str] | None = None, decode: bool = False, forget: bool = False) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) with ``token_ids`` (array of int) of the column ``text``.

    With ``decode``, ``decoded`` has the text that the ids stand for, made in the same task. Columns of these names are
    replaced. ``vocabulary`` is the path of a tokenizer file the Spark driver can read. A null text counts as empty
    and has no tokens. Results leave a task in small parts, so its memory does not grow with the texts.
    With ``forget``, each task frees the memory of the words it remembered when it ends, so that later jobs in the
    same Python worker can use it; the next task encodes those words anew.
    """
    name = _send(docs.sparkSession, vocabulary)
    made = ["token_ids", "decoded"] if decode else ["token_ids"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in made]
    schema = docs.select(kept).schema.add("token_ids", T.ArrayType(T.IntegerType()))
    if decode:
        schema = schema.add("decoded", "string")

    def part(batch: pa.RecordBatch, ids: list[np.ndarray], tokenizer: WordTokenizer) -> pa.RecordBatch:
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        columns = [*batch.columns[1:], pa.ListArray.from_arrays(ends, np.concatenate(ids))]
        if decode:
            columns.append(pa.array([tokenizer.decode(x.tolist()) for x in ids], pa.string()))
        return pa.RecordBatch.from_arrays(columns, schema.names)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(name)
        for batch in batches:
            start, held, ids = 0, 0, []
            for text in batch.column(0):
                ids.append(tokenizer.encode(text.as_py() or ""))
                held += len(ids[-1])
                if held >= TOKENS_HELD:
                    yield part(batch.slice(start, len(ids)), ids, tokenizer)
                    start, held, ids = start + len(ids), 0, []
            if ids:
                yield part(batch.slice(start), ids, tokenizer)
        if forget:
            tokenizer.forget()

    return docs.select(F.col("text").alias("text_to_encode"), *kept).mapInArrow(encode, schema)


def decode_tokens(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text its ``token_ids`` stand for; null or no ids give an empty text."""
    name = _send(encoded.sparkSession, vocabulary)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = _tokenizer(name)
        for rows in batches:
            yield pd.Series([tokenizer.decode(() if ids is None else ids.tolist()) for ids in rows], dtype=object)

    return encoded.withColumn("decoded", decode("token_ids"))
