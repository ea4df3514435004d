"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents.  Every path from a root to a node
is a rule, a conjunction of limits on a few statistics.  A lasso logistic
regression weighs the rules and drops most of them.  The rules left are compiled
into one Spark column, so scoring is a plain projection without shuffle.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.llm.text import read_table, words

SAMPLE_ROWS = 20_000
SYMBOLS = "#*$%&<>^~=_@{}[]\\"
STATISTICS = ("log_words", "word_length", "distinct_share", "symbol_share", "bar_share", "shout_share",
              "stop_share", "upper_share", "digit_share", "line_share")


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_statistics``: the text's numbers in the order of ``STATISTICS``.
    Shares are per word or per character; a null or blank text has all zeros."""
    def held(characters: str) -> Column:
        return F.col("_n_chars") - F.length(F.translate(F.col(text), characters, ""))

    def share(part: Column, whole: str) -> Column:
        return F.when(F.col(whole) > 0, part / F.col(whole)).otherwise(0.0)

    return (docs.withColumn("_words", words(F.col(text)))
            .withColumn("_n_words", F.size("_words"))
            .withColumn("_n_chars", F.coalesce(F.length(text), F.lit(0)))
            .withColumn("_statistics", F.array(*[F.coalesce(x.cast("double"), F.lit(0.0)) for x in (
                F.log1p("_n_words"), share(F.col("_n_chars"), "_n_words"),
                share(F.size(F.array_distinct("_words")), "_n_words"),
                share(held(SYMBOLS), "_n_words"), share(held("|"), "_n_words"), share(held("!?"), "_n_words"),
                share(held(".,"), "_n_words"), share(held(string.ascii_uppercase), "_n_chars"),
                share(held(string.digits), "_n_chars"), share(held("\n"), "_n_words"))]))
            .drop("_words", "_n_words", "_n_chars"))


@dataclass(frozen=True)
class Rule:
    """Holds where every limit does: (statistic, whether at most, bound)."""
    limits: tuple[tuple[int, bool, float], ...]
    weight: float = 0.0

    def column(self, statistics: str = "_statistics") -> Column:
        holds = F.lit(True)
        for at, at_most, bound in self.limits:
            value = F.col(statistics)[at]
            holds = holds & ((value <= bound) if at_most else (value > bound))
        return F.when(holds, 1.0).otherwise(0.0)

    def __str__(self) -> str:
        parts = [f"{STATISTICS[at]} {'<=' if at_most else '>'} {bound:.4g}" for at, at_most, bound in self.limits]
        return f"{self.weight:+.3f} if " + " and ".join(parts)


@dataclass(frozen=True)
class RuleModel:
    rules: tuple[Rule, ...]
    intercept: float

    def score(self, statistics: str = "_statistics") -> Column:
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + rule.column(statistics) * rule.weight
        return 1 / (1 + F.exp(-total))


def _paths(node, limits: tuple = ()) -> set[tuple]:
    """The limits on the way to every node below the root."""
    found = {limits} if limits else set()
    if node.subtreeDepth():
        split = node.split()
        at, bound = split.featureIndex(), split.threshold()
        found |= _paths(node.leftChild(), (*limits, (at, True, bound)))
        found |= _paths(node.rightChild(), (*limits, (at, False, bound)))
    return found


def fit_rules(examples: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002,
              seed: int = 11) -> RuleModel:
    """Learn from ``examples(_statistics, label)``, label 0 or 1.

    Examples of one label only, or none at all, give a model that scores every
    text by the label's smoothed share.
    """
    counts = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    if min(counts.get(0, 0), counts.get(1, 0)) == 0:
        odds = (counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)
        return RuleModel((), math.log(odds))
    train = examples.select(F.col("label").cast("double").alias("label"), "_statistics",
                            array_to_vector("_statistics").alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird",
                                    seed=seed).fit(train)
    limits = sorted(set().union(*(_paths(tree._call_java("rootNode")) for tree in forest.trees)))
    rules = [Rule(x) for x in limits]
    held = train.select("label", array_to_vector(F.array(*[r.column() for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(held)
    weighted = [Rule(r.limits, float(w)) for r, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w]
    return RuleModel(tuple(weighted), float(lasso.intercept))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> RuleModel:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of doc_id.

    ``labels(doc_id, quality)``: rows with a null are not used.
    """
    chosen = (labels.select("doc_id", F.col("quality").alias("label")).dropna()
              .orderBy(F.xxhash64("doc_id", F.lit(3)), "doc_id", "label").limit(sample_rows))
    examples = with_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return fit_rules(examples.select("_statistics", "label").repartition(4).persist())


def keep_good(docs: DataFrame, model: RuleModel) -> DataFrame:
    """The rows of ``docs`` that score at least one half, columns unchanged.

    The statistics pass through ``explode``, as Spark would otherwise copy their
    computation into the filter once per use.
    """
    held = (with_statistics(docs.select("text", F.struct("*").alias("document")))
            .select("document", F.explode(F.array("_statistics")).alias("held")))
    return held.where(model.score("held") >= 0.5).select("document.*")


def training_fold(doc_id: Column, folds: int, left_out: int) -> Column:
    """Whether a document may be learnt from: all but one of ``folds`` parts, by the id's checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds != left_out


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, by a model that never saw a third of the labels."""
    docs = read_table(spark, base_dir, "documents")
    learnt = training_fold(F.col("doc_id"), 3, 1)
    model = fit_quality(docs, read_table(spark, base_dir, "labels").where(learnt))
    score = model.score()
    return (with_statistics(docs.select("doc_id", "text"))
            .select("doc_id", (~learnt).alias("held_out"), score.alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0)))
