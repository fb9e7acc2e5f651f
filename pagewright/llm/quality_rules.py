"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and
one bit per failed rule, so a policy -- a named, versioned set of rules -- is a
bit mask, and asking what a policy would do without one of its rules reads the
ledger, not the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewright.llm.common import words

#: Rule name -> SQL condition over the measurements that makes a document fail. A rule's bit is its place here;
#: new rules go to the end, so stored ledgers stay readable.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}

#: Versions of the policy: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "symbols", "repeated_lines", "word_length"),
}

SYMBOLS = "[#*$%&|<>]"


def rule_mask(rules) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(r) for r in set(rules))


def _repeated_window_words(word_list: str, n: str) -> Column:
    """Words lying in a three-word window that occurs at least twice in the text.

    Each window becomes one long: its hash above, its position in the low bits. Sorted,
    equal windows are neighbours; their words are compared too, so a hash collision cannot
    count. The positions found, in order, give the union of the windows they start.
    """
    low = f"(length(bin({n})))"
    at = f"cast({{x}} & (shiftleft(1L, {low}) - 1) as int)"
    same = (f"(shiftright({{a}}, {low}) = shiftright({{b}}, {low})"
            f" and slice({word_list}, {at.format(x='{a}')} + 1, 3) = slice({word_list}, {at.format(x='{b}')} + 1, 3))")
    packed = (f"sort_array(transform(sequence(0, {n} - 3), i -> shiftleft("
              f"xxhash64({word_list}[i], {word_list}[i + 1], {word_list}[i + 2]), {low}) | cast(i as bigint)))")
    return packed, same, at


def measure(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and the measurements the rules read (all long).

    n_words and word_chars count words and their code points; n_symbols counts the
    characters ``#*$%&|<>``; n_lines counts lines holding a word and n_dup_lines those
    equal to an earlier one; n_repeat_words counts the words covered by three-word windows
    that occur twice or more. A null text has no words and measures zero throughout.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        "doc_id", words(F.col("text")).alias("w"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"),
    ).withColumn("n", F.size("w"))
    packed, same, at = _repeated_window_words("w", "n")
    windows = split.withColumn("packed", F.expr(f"case when n > 3 then {packed} else array() end"))
    before, after = same.format(a="x", b="packed[i - 1]"), same.format(a="x", b="packed[i + 1]")
    repeated = windows.withColumn("starts", F.expr(
        f"sort_array(transform(filter(packed, (x, i) -> (i > 0 and {before}) or (i < n - 3 and {after})),"
        f" x -> {at.format(x='x')}))"))
    covered = F.expr(
        "case when size(starts) = 0 then 0L else aggregate(sequence(1, size(starts)), 3L,"
        " (total, i) -> total + case when i < size(starts) then least(3, starts[i] - starts[i - 1]) else 0 end) end")
    return repeated.select(
        "doc_id",
        F.col("n").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
    )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every document with ``failed``, one bit per failed rule."""
    bits = F.lit(0).cast("long")
    for i, condition in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return measure(docs).withColumn("failed", bits)


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: rule, failing documents, and documents only it rejects.

    The ledger is first counted by its distinct bit patterns, at most two to the number of
    rules, so the texts are never read again.
    """
    mask = rule_mask(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count(F.lit(1)).alias("docs"))
    rule = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(rule_mask([name])).cast("long").alias("bit")) for name in POLICIES[policy]]))
    return (
        patterns.select("bits", "docs", rule.alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("docs")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("docs")).otherwise(0)).alias("only_this_rule"),
        )
    )
