"""Conversations as one token stream in which shared beginnings appear once.

Conversations that start with the same turns share them in a prefix tree. The tree is emitted
depth-first: each turn once, with the positions its tokens would have in the conversation and the
intervals of the stream -- its ancestors -- that they attend to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagewright.llm.common import stored

#: A turn is START role newline text END newline.
START, END = "<|im_start|>", "<|im_end|>\n"

TRAINED_ROLE = "assistant"


def escape(text: str) -> str:
    """Text in which no control string can appear; ``unescape`` gives it back."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return regex.sub(r"\\(.)", lambda m: "\n" if m[1] == "l" else m[1], text, flags=regex.DOTALL)


@lru_cache(maxsize=2)
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


def prefix_tree(conversations: DataFrame, vocabulary: str) -> tuple[DataFrame, DataFrame]:
    """The turns of all conversations as a prefix tree, and each conversation's way through it.

    ``conversations`` has conv_id, turn, role, text; rows with equal turns are ordered by role and
    text, and null roles and texts are empty. ``vocabulary`` is a byte-level tokenizer file.

    The tree has a row per distinct beginning: ``node``, ``depth``, ``tokens``, ``first`` and ``last``
    (its half-open interval in the stream), ``position`` (of its first token), ``attends`` (its ancestors'
    intervals, outermost first), ``loss_from`` and ``loss_to`` (its trained tokens). The ways have conv_id
    and ``path``, its nodes in order. A conversation is one value, so it has to fit into a task.
    """
    conversations.sparkSession.sparkContext.addFile(vocabulary)
    name = vocabulary.rsplit("/", 1)[-1]
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    beginning = F.aggregate("turns", F.array(F.lit("")), lambda path, t: F.concat(path, F.array(F.sha2(F.concat_ws(
        "\n", F.element_at(path, -1), F.length(t["role"]).cast("string"), t["role"], t["text"]), 256))))
    ways = stored(turns.select("conv_id", "turns", F.slice(beginning, 2, F.size("turns")).alias("path")), "chat_ways")
    nodes = ways.select("path", F.posexplode("turns").alias("depth", "t")).select(
        F.get("path", "depth").alias("node"), "depth", F.slice("path", 1, F.col("depth") + 1).alias("path"), "t.role", "t.text",
    ).dropDuplicates(["node"])

    @F.pandas_udf("tokens array<int>, loss_from int, loss_to int")
    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for roles, texts in batches:
            rows = []
            for role, text in zip(roles, texts):
                parts = START + escape(role).replace("\n", "\\l") + "\n", escape(text), END
                head, body, tail = (x.ids for x in _tokenizer(name).encode_batch(list(parts), add_special_tokens=False))
                rows.append((head + body + tail, len(head), len(head) + len(body) * (role == TRAINED_ROLE)))
            yield pd.DataFrame(rows, columns=["tokens", "loss_from", "loss_to"])

    # Sorted by path, a turn comes right before the turns that follow it: depth-first order. Each block of the
    # sorted nodes adds up its own tokens, and the blocks' totals, one row each, place the blocks.
    dealt = nodes.repartitionByRange("path").withColumn("block", F.spark_partition_id())
    ordered = stored(dealt.withColumn("e", encode("role", "text")).select("node", "depth", "path", "block", "e.*"), "chat_nodes")
    size = F.size("tokens").cast("long")
    blocks = ordered.groupBy("block").agg(F.sum(size).alias("size"))
    before = F.sum("size").over(Window.orderBy("block")) - F.col("size")
    placed = ordered.join(F.broadcast(blocks.select("block", before.alias("before"))), "block").withColumn(
        "last", F.col("before") + F.sum(size).over(Window.partitionBy("block").orderBy("path")))
    placed = stored(placed.withColumn("first", F.col("last") - size).drop("block", "before"), "chat_placed")
    spans = placed.select(F.col("node").alias("ancestor"), F.struct("depth", "first", "last").alias("span"))
    above = placed.filter("depth > 0").select(
        "node", F.explode(F.slice("path", 1, F.col("depth"))).alias("ancestor")).join(spans, "ancestor").groupBy("node").agg(
        F.sort_array(F.collect_list("span")).alias("spans"), F.sum(F.expr("span.last - span.first")).alias("position"))
    attends = F.transform("spans", lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))
    tree = placed.join(above, "node", "left").select(
        "node", "depth", "tokens", "first", "last", F.coalesce("position", F.lit(0)).alias("position"),
        F.coalesce(attends, F.array().cast("array<struct<first: bigint, last: bigint>>")).alias("attends"), "loss_from", "loss_to")
    return tree, ways.select("conv_id", "path")


def read_back(tree: DataFrame, ways: DataFrame, vocabulary: str) -> DataFrame:
    """The conversations that the token stream holds: conv_id and ``turns``, in order.

    Each turn has depth, ``formatted`` (the template's text), role and text, and ``trained``, the text under the loss mask.
    """
    tree.sparkSession.sparkContext.addFile(vocabulary)
    name = vocabulary.rsplit("/", 1)[-1]

    @F.pandas_udf("formatted string, role string, text string, trained string")
    def decode(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for tokens, starts, ends in batches:
            rows = []
            for ids, a, b in zip(tokens, starts, ends):
                read = _tokenizer(name).decode_batch([ids.tolist(), ids[a:b].tolist()], skip_special_tokens=False)
                role, _, text = read[0][len(START):-len(END)].partition("\n")
                rows.append((read[0], unescape(role), unescape(text), unescape(read[1])))
            yield pd.DataFrame(rows, columns=["formatted", "role", "text", "trained"])

    said = tree.select("node", decode("tokens", "loss_from", "loss_to").alias("said"))
    steps = ways.select("conv_id", F.posexplode("path").alias("depth", "node")).join(said, "node")
    return steps.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("depth", "said.*"))).alias("turns"))


def conversation_digests(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """Digests of every conversation as read back from its token stream, to compare with the source.

    conv_id; n_turns; turns_sha256 of role, newline, text, newline per turn; loss_chars and loss_sha256 of
    the trained text; formatted_chars of the formatted conversation.
    """
    turns = read_back(*prefix_tree(conversations, vocabulary), vocabulary)
    trained = F.array_join("turns.trained", "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.length(F.array_join("turns.formatted", "")).cast("long").alias("formatted_chars"))
