"""Document rates that bring a corpus to target shares of tokens per domain.

Only some documents are labelled with a domain. A classifier trained on them gives every document
a probability for each domain, and projected gradient steps find nonnegative rates -- how often each
document is used -- for which the expected tokens of every domain meet their target. One step needs
only the domains' totals, so the documents never leave the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.llm.common import ascii_lower, stored, words

#: At most so many labelled documents, chosen by a hash of their id, train the classifier.
MAX_LABELLED = 20_000

FEATURES = 1 << 12

#: The domains' shares are met to within this, or the steps end.
TOLERANCE = 0.001
STEPS = 40


def features(docs: DataFrame) -> DataFrame:
    """``docs`` with its words and three measures: symbols, repeated words and shortness."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.greatest(F.size("mix_words"), F.lit(1))
    return docs.withColumn("mix_words", words(ascii_lower(text))).withColumns({
        "mix_symbols": F.least(F.regexp_count(text, F.lit("[#*$%&|<>]")) / size, F.lit(1.0)),
        "mix_repeats": 1 - F.size(F.array_distinct("mix_words")) / size,
        "mix_short": 1 / size,
    })


def domain_posteriors(docs: DataFrame, labelled: DataFrame) -> tuple[DataFrame, list[str]]:
    """doc_id, ``tokens`` (words) and ``posterior`` (a probability per domain) of every document; the domains' names.

    ``labelled`` has doc_id and domain. Without any labelled document the list of domains is empty.
    """
    known = labelled.filter("doc_id is not null and domain is not null").groupBy("doc_id").agg(
        F.min("domain").alias("domain")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    train = stored(features(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")).drop("text"), "labelled_documents")
    rows = features(docs.select("doc_id", "text")).drop("text")
    names = sorted(r["domain"] for r in train.select("domain").distinct().collect())
    tokens = F.size("mix_words").cast("long").alias("tokens")
    if len(names) < 2:
        return rows.select("doc_id", tokens, F.array(*[F.lit(1.0)] * len(names)).alias("posterior")), names
    model = Pipeline(stages=[
        StringIndexer(inputCol="domain", outputCol="mix_label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="mix_words", outputCol="mix_counts", numFeatures=FEATURES),
        Normalizer(inputCol="mix_counts", outputCol="mix_rates"),
        VectorAssembler(inputCols=["mix_rates", "mix_symbols", "mix_repeats", "mix_short"], outputCol="features"),
        LogisticRegression(labelCol="mix_label", maxIter=30, regParam=1e-4),
    ]).fit(train)
    scored = rows
    for stage in model.stages[1:]:
        scored = stage.transform(scored)
    return scored.select("doc_id", tokens, vector_to_array("probability").alias("posterior")), names


def document_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], growth: float | None = None) -> DataFrame:
    """doc_id, tokens, posterior and ``rate``, how often each document is used to meet the target shares.

    ``growth`` is the mixed corpus's size over the present one. By default it is the least at which no
    domain wanted at half its present share or more has to lose tokens. Domains without a target get
    none; targets are scaled to sum to one over the domains that occur. Documents without words keep rate 1.
    """
    base, names = domain_posteriors(docs, labelled)
    base = stored(base, "domain_posteriors")
    wanted = [max(0.0, targets.get(n, 0.0)) for n in names]

    def shares(rate) -> list[float]:
        """Tokens of each domain at the given rates, over all present tokens."""
        row = base.agg(F.sum("tokens"), *[F.sum(rate * F.col("tokens") * F.get("posterior", F.lit(k))) for k in range(len(names))]).first()
        return [(x or 0.0) / row[0] if row[0] else 0.0 for x in row[1:]]

    rate = F.lit(1.0)
    now = shares(rate)
    if not sum(now) or not sum(wanted):
        return base.withColumn("rate", rate)
    wanted = [w / sum(wanted) for w in wanted]
    if growth is None:
        growth = max([1.0, *(s / w for s, w in zip(now, wanted) if w >= s / 2 and w)])
    present = now
    for _ in range(STEPS):
        gap = [s - growth * w for s, w in zip(now, wanted)]
        if max(map(abs, gap)) <= TOLERANCE:
            break
        # The squared gaps are weighed by the domains' present shares, which makes 1 a safe step length.
        down = sum((F.get("posterior", F.lit(k)) * F.lit(g / p) for k, (g, p) in enumerate(zip(gap, present)) if p > 0), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - down)
        now = shares(rate)
    return base.withColumn("rate", F.when(F.col("tokens") > 0, rate).otherwise(F.lit(1.0)))


def copies(rate, doc_id):
    """Whole uses of a document: the rate rounded up or down by a hash of the doc_id, right on average."""
    return F.floor(rate + F.pmod(F.xxhash64(F.lit("mix"), doc_id), F.lit(1_000_000)) / 1_000_000).cast("int")


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], growth: float | None = None) -> DataFrame:
    """``docs`` with every row left out, kept or repeated by its rate. Rows without a doc_id are kept once."""
    rates = document_rates(docs, labelled, targets, growth).groupBy("doc_id").agg(F.max("rate").alias("rate"))
    uses = rates.filter("doc_id is not null").select("doc_id", copies(F.col("rate"), F.col("doc_id")).alias("uses"))
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("doc")).join(uses, "doc_id", "left")
    repeated = rows.withColumn("use", F.explode(F.array_repeat(F.lit(1), F.coalesce("uses", F.lit(1)))))
    return repeated.select(*[F.col(f"doc.`{c}`") for c in docs.columns])
