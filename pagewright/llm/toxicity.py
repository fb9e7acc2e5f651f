"""Toxic passages as maximum-scoring segments of a text.

Every word scores the log-odds of appearing in toxic rather than clean labelled texts, smoothed by a
Dirichlet prior from all labelled texts and brought as near to zero as its standard error allows: a
word seen too seldom to tell scores nothing. A linear scan finds every passage
whose total cannot be raised by growing or shrinking it. Extreme-value statistics say how
surprising a passage would be in a clean text of that length, and the passages of a text
together give its score.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.llm.common import hashed_sample, stored

#: Scripts that put no spaces between words; each of their characters counts as a word.
UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"

WORD = regex.compile(rf"[{UNSPACED}]|[\w--[{UNSPACED}]]+", regex.V1)

#: About so many labelled documents at most, chosen by a hash of their id, train the model.
MAX_LABELLED = 50_000

#: A task hands its word counts on when they hold so many words.
WORDS_HELD = 50_000

#: Weight of the prior over that of the labelled documents.
PRIOR = 0.2

#: Log-odds are brought nearer to zero by so many standard errors.
DOUBT = 2.5

#: And by this, so that words of a language or subject that is toxic a little more often do not add up in clean texts.
LEAST_ODDS = 0.25

#: Every word without a score takes this much off a passage.
DRIFT = 0.1

#: A document is toxic when its passages would arise in fewer than this share of clean documents.
SIGNIFICANCE = 0.001

#: The level is lowered while more than this share of the clean labelled texts reach it ...
FALSE_ALARMS = 0.01

#: ... but not so far that fewer than this share of the toxic ones do, whatever is wrongly labelled clean.
FOUND = 0.95


@dataclass(frozen=True)
class ToxicModel:
    """Word scores with the two constants of the extreme-value law: the chance that a clean text of
    ``n`` words holds a passage of ``s`` or more is ``1 - exp(-scale * n * exp(-decay * s))``. A text is toxic
    when chance gives its passages with less than ``level``."""

    scores: dict[str, float]
    decay: float
    scale: float
    level: float = SIGNIFICANCE


def segments(hits: list[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring passages (first word, last word, score) in one pass over the scoring words.

    ``hits`` holds place and score, of either sign; every word between costs ``drift``. Each passage found so
    far knows the last one before it that began at a lower total, so no passage is passed over twice.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, lower one
    total, at = 0.0, -1
    for place, score in hits:
        before = total - drift * (place - at - 1)
        first, total, at = place, before + score, place
        if score < 0:
            continue
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                found.append((first, place, before, total, j))
                break
            first, before = found[j][0], found[j][2]
            del found[j:]
    return [(a, b, after - before) for a, b, before, after, _ in found]


def text_evidence(text: str, model: ToxicModel) -> tuple[float, list[tuple[int, int, float]], int]:
    """How surprising a text's passages are in a clean text (1: not at all), the passages, and its words.

    The second occurrence of a word counts half, the third a third: a repeated word tells less each time.
    """
    tokens = WORD.findall(text.lower())
    score, times = model.scores.get, Counter()
    hits = []
    for i, word in enumerate(tokens):
        if s := score(word):
            times[word] += 1
            hits.append((i, s / times[word]))
    if not hits:
        return 1.0, [], len(tokens)
    found = segments(hits, DRIFT)
    # Sum statistics: the r best passages together, each in units of what chance would give.
    level, p, total = math.log(model.scale * len(tokens)), 1.0, 0.0
    for r, (_, _, s) in enumerate(sorted(found, key=lambda x: -x[2]), start=1):
        unit = model.decay * s - level
        total += unit
        if unit <= 0 or total <= r:
            break
        if r == 1:
            tail = -math.expm1(-math.exp(-total))
        else:
            tail = math.exp(-total + (r - 1) * math.log(total) - math.lgamma(r + 1) - math.lgamma(r))
        p = min(p, tail * 2.0 ** r / 2)  # halved for every further passage that was tried
    return p, found, len(tokens)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words in batches of text and toxic, in parts to be summed, so memory does not grow with the texts."""

    def part() -> pa.RecordBatch:
        found = list(holding[0].keys() | holding[1].keys())
        return pa.RecordBatch.from_pydict({
            "word": pa.array(found, pa.string()), "in_toxic": pa.array([holding[1][w] for w in found], pa.int64()),
            "in_clean": pa.array([holding[0][w] for w in found], pa.int64()), "clean_words": pa.array([occurrences[w] for w in found], pa.int64())})

    holding, occurrences = (Counter(), Counter()), Counter()
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            tokens = WORD.findall((text.as_py() or "").lower())
            holding[toxic].update(set(tokens))
            if not toxic:
                occurrences.update(tokens)
            if len(holding[0]) + len(holding[1]) >= WORDS_HELD:
                yield part()
                holding, occurrences = (Counter(), Counter()), Counter()
    yield part()


def word_counts(texts: DataFrame) -> DataFrame:
    """For every word of ``texts`` (text, toxic): toxic and clean documents that hold it, and its occurrences in clean ones."""
    return texts.select("text", "toxic").mapInArrow(count_words, "word string, in_toxic long, in_clean long, clean_words long").groupBy("word").agg(
        *[F.sum(c).alias(c) for c in ("in_toxic", "in_clean", "clean_words")])


def train(docs: DataFrame, labels: DataFrame) -> ToxicModel:
    """Learn word scores and the extreme-value law from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Only labelled documents are read, about ``MAX_LABELLED`` of them at most; a document labelled both ways
    counts as toxic. Without toxic or without clean documents no word scores and every text is clean.
    """
    marked = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", "text").join(F.broadcast(hashed_sample(marked, MAX_LABELLED)), "doc_id")
    n_toxic, n_clean = texts.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not n_toxic or not n_clean:
        return ToxicModel({}, 1.0, 1.0)
    counted = stored(word_counts(texts), "labelled_words")
    share = PRIOR * (F.col("in_toxic") + F.col("in_clean")) / (n_toxic + n_clean)
    toxic, clean = F.col("in_toxic") + share * n_toxic, F.col("in_clean") + share * n_clean
    odds = F.log(toxic / n_toxic) - F.log(clean / n_clean)
    score = F.signum(odds) * F.greatest(F.abs(odds) - LEAST_ODDS - DOUBT * F.sqrt(1 / toxic + 1 / clean), F.lit(0.0))
    top = counted.select("word", score.alias("odds"), "clean_words").filter("odds != 0").collect()  # few of the labelled sample's words
    scores = {r["word"]: r["odds"] for r in top}
    all_clean = counted.agg(F.sum("clean_words")).first()[0] or 1
    # decay: the positive root of E[exp(decay * score)] = 1 over the words of clean texts
    rates = np.array([(r["clean_words"] + 0.5) / all_clean for r in top])
    values = np.array([r["odds"] for r in top])
    rest = max(0.0, 1 - rates.sum())
    low, high = 1e-6, 50.0
    for _ in range(100):
        mid = (low + high) / 2
        with np.errstate(over="ignore"):
            excess = rest * math.exp(-mid * DRIFT) + (rates * np.exp(mid * values)).sum() - 1
        low, high = (low, mid) if excess > 0 else (mid, high)
    model = ToxicModel(scores, low, 1.0)

    @F.pandas_udf("double")
    def clean_tail(column: pd.Series) -> pd.Series:
        """Words times exp(-decay * best passage): exponential with mean 1 / scale in clean texts."""
        out = []
        for t in column:
            _, found, n = text_evidence(t or "", model)
            out.append(n * math.exp(-model.decay * max((s for _, _, s in found), default=0.0)))
        return pd.Series(out)

    mean = texts.filter("toxic = 0").agg(F.avg(clean_tail("text"))).first()[0]
    return with_level(ToxicModel(scores, low, 1 / max(mean or 1.0, 1e-9)), texts)


def with_level(model: ToxicModel, texts: DataFrame) -> ToxicModel:
    """``model`` with its level lowered as far as labelled ``texts`` (text, toxic) ask for.

    Words of one text are not independent, so clean texts reach the level that the law gives more often than it says.
    """

    @F.pandas_udf("double")
    def chance(column: pd.Series) -> pd.Series:
        return pd.Series([text_evidence(t or "", model)[0] for t in column], dtype="float64")

    judged = texts.select("toxic", chance("text").alias("p"))
    reached = judged.agg(
        F.percentile_approx(F.when(F.col("toxic") == 0, F.col("p")), FALSE_ALARMS), F.percentile_approx(F.when(F.col("toxic") == 1, F.col("p")), FOUND))
    return replace(model, level=min(SIGNIFICANCE, max(*reached.first(), sys.float_info.min)))


def score_texts(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1, one half at the model's level) and ``passages``.

    A passage gives its first and last word (from 0) and its score; every significant one is listed.
    Null, empty and blank texts have no passage and the lowest score.
    """

    @F.pandas_udf("toxicity double, passages array<struct<first_word: int, last_word: int, score: double>>")
    def judged(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            p, found, n = text_evidence(text or "", model)
            significant = [
                {"first_word": a, "last_word": b, "score": s} for a, b, s in found
                if model.scale * n * math.exp(-model.decay * s) < SIGNIFICANCE]
            out.append((model.level / (model.level + p), significant))
        return pd.DataFrame(out, columns=["toxicity", "passages"])

    kept = [c for c in docs.columns if c not in ("toxicity", "passages")]
    return docs.select(F.struct(*kept).alias("doc"), judged("text").alias("judged")).select("doc.*", "judged.*")
