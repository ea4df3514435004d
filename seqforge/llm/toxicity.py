"""Toxicity: a linear-chain conditional random field (CRF) tags toxic words.

Labelled documents first give each word form and word beginning an evidence: the
lower bound of its log-odds to occur in toxic rather than in clean documents.
The labelled tokens come from the same documents, in two halves: a word of a toxic
document is toxic if its own half has evidence for it, while the field sees the
evidence of the other half. So it learns how far evidence holds for texts that
didn't give it, and how toxic words follow each other.
Forward-backward marginals then give the offending spans and, taken together,
a document's score, to which repeated weak words add up.  Scoring is a projection: nothing is shuffled.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.llm.fingerprint import with_sketch
from seqforge.llm.text import read_table, utf8

SAMPLE_ROWS = 20_000
REACH = 16  # tokens on either side of an evident word whose marginals it can change
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_TRAILING = bytes(range(0x80, 0xC0))


def token_features(word: bytes) -> list[bytes]:
    """A lower-case word's form, and its beginnings of 4 to 6 bytes, without outer punctuation."""
    bare = word.strip(_PUNCTUATION)
    return [b"=" + bare] + [b"^" + bare[:k] for k in (4, 5, 6) if len(bare) >= k] if bare else []


@dataclass(frozen=True)
class ToxicityModel:
    """``evidence`` by feature; ``weights``: bias, trust in evidence, and what entering,
    leaving and staying in a toxic span adds."""
    evidence: dict[bytes, float]
    weights: tuple[float, float, float, float, float]

    @cached_property
    def of_word(self) -> dict[bytes, float]:
        model = self.evidence

        class Known(dict):
            def __missing__(self, word: bytes) -> float:
                if len(self) > 1 << 20:
                    self.clear()
                found = self[word] = max((model.get(f, 0.0) for f in token_features(word)), default=0.0)
                return found

        return Known()

    @cached_property
    def neutral(self) -> float:
        """The marginal of a word without evidence far from any with evidence."""
        return float(marginals(np.zeros(4 * REACH + 1), self.weights)[2 * REACH])

    def tag(self, words: list[bytes]) -> tuple[float, list[int]]:
        """The text's score, and the positions of its toxic words.

        The score is the chance that any word is toxic, set against that of a text
        without evidence: such texts, and empty ones, score 0.
        """
        evidence = list(map(self.of_word.__getitem__, words))
        at = [i for i, e in enumerate(evidence) if e]
        clean, toxic = 0.0, []
        for start, end in surroundings(at, len(evidence)):
            chance = marginals(np.array(evidence[start:end]), self.weights)
            clean += float(np.log1p(-np.minimum(chance, 1 - 1e-12)).sum()) - (end - start) * math.log1p(-self.neutral)
            toxic += (start + np.flatnonzero(chance >= 0.5)).tolist()
        return min(1.0, max(0.0, 1 - math.exp(clean))), toxic


def surroundings(at: list[int], length: int) -> list[tuple[int, int]]:
    """The stretches of a text within ``REACH`` words of the positions ``at``."""
    found: list[tuple[int, int]] = []
    for i in at:
        start, end = max(0, i - REACH), min(length, i + REACH + 1)
        if found and start <= found[-1][1]:
            start = found.pop()[0]
        found.append((start, end))
    return found


def _potentials(evidence: np.ndarray, weights) -> np.ndarray:
    return np.exp(np.clip(weights[0] + weights[1] * evidence, -40, 40))


def _messages(potentials: list, weights) -> tuple[list, list]:
    """Each token's odds to be toxic by the tokens up to it, and by those after it.

    A token's item is a number or, for several texts at once, an array.
    """
    enter, leave, stay = map(math.exp, weights[2:])
    ahead, behind = [potentials[0]], [potentials[-1] * 0 + 1]
    for own in potentials[1:]:
        ahead.append(own * (enter + stay * ahead[-1]) / (1 + leave * ahead[-1]))
    for own in potentials[:0:-1]:
        after = own * behind[-1]
        behind.append((leave + stay * after) / (1 + enter * after))
    return ahead, behind[::-1]


def marginals(evidence: np.ndarray, weights) -> np.ndarray:
    """The chance of each token of a text to be toxic."""
    ahead, behind = map(np.array, _messages(_potentials(evidence, weights).tolist(), weights))
    return ahead * behind / (1 + ahead * behind)


def fit_field(evidence: np.ndarray, toxic: np.ndarray, times: np.ndarray, steps: int = 200,
              decay: float = 1e-3) -> tuple[float, ...]:
    """Weights that make the 0/1 tags ``toxic`` likeliest given ``evidence``.

    Each column is a window of a text, which occurs ``times`` times.
    """
    weights, drift, swing = np.array([-4.0, 1.0, 0.0, 0.0, 0.0]), np.zeros(5), np.zeros(5)
    before, after = toxic[:-1], toxic[1:]
    evident = max(1, times[evidence.any(axis=0)].sum())

    def totals(*counts: np.ndarray) -> np.ndarray:
        return np.array([(c @ times).sum() for c in counts])

    seen = totals(toxic, toxic * evidence, (1 - before) * after, before * (1 - after), before * after)
    for k in range(1, steps + 1):
        own = _potentials(evidence, weights)
        ahead, behind = map(np.array, _messages(list(own), weights))
        chance = ahead * behind / (1 + ahead * behind)
        enter, leave, stay = np.exp(weights[2:])
        left, entered = leave * ahead[:-1], enter * own[1:] * behind[1:]
        stayed = stay * ahead[:-1] * own[1:] * behind[1:]
        every = 1 + left + entered + stayed
        slope = (seen - totals(chance, chance * evidence, entered / every, left / every, stayed / every)) / evident
        slope -= decay * weights
        drift, swing = 0.9 * drift + 0.1 * slope, 0.99 * swing + 0.01 * slope ** 2
        weights = weights + 0.1 * (drift / (1 - 0.9 ** k)) / (np.sqrt(swing / (1 - 0.99 ** k)) + 1e-8)
    return tuple(float(w) for w in weights)


def fit_evidence(examples: DataFrame, least: float = 1.0) -> list[dict[bytes, float]]:
    """Features with an evidence of at least ``least`` in ``examples(text binary, toxic, half)``:
    in half 0, in half 1, and in all.

    Rates are compared, not counts, so toxic words that clean texts hold now and
    then stay. The beginning of a toxic word is often that of harmless ones too:
    it is left out if a longer beginning has more evidence.
    """
    kinds = [(half, toxic) for half in (0, 1) for toxic in (0, 1)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {kind: Counter() for kind in kinds}
        for batch in batches:
            for text, toxic, half in zip(batch["text"], batch["toxic"], batch["half"]):
                found[half, toxic].update({f for word in set(text.lower().split()) for f in token_features(word)})
        features = list(set().union(*found.values()))
        yield pd.DataFrame({"feature": features} | {f"n{h}{t}": [found[h, t][f] for f in features] for h, t in kinds})

    texts = {(r["half"], r["toxic"]): r["count"] for r in examples.groupBy("half", "toxic").count().collect()}

    def evidence(halves: tuple[int, ...]) -> Column:
        # Of all texts the mean half counts, so that the field finds the scale it knows.
        clean, toxic = (sum(F.col(f"n{h}{t}") for h in halves) / len(halves) + 0.5 for t in (0, 1))
        n_clean, n_toxic = (sum(texts.get((h, t), 0) for h in halves) / len(halves) + 1 for t in (0, 1))
        bound = F.log(toxic / n_toxic) - F.log(clean / n_clean) - 1.64 * F.sqrt(1 / toxic + 1 / clean)
        return F.when(bound >= least, bound)

    names = [f"n{h}{t}" for h, t in kinds]
    rows = (examples.mapInPandas(count, "feature binary, " + ", ".join(f"{n} long" for n in names))
            .groupBy("feature").agg(*(F.sum(n).alias(n) for n in names))
            .select("feature", *(evidence(halves).alias(f"e{i}") for i, halves in enumerate([(0,), (1,), (0, 1)])))
            .where("coalesce(e0, e1, e2) IS NOT NULL").collect())
    return [_longest({bytes(r.feature): r[f"e{i}"] for r in rows if r[f"e{i}"] is not None}) for i in range(3)]


def _longest(evidence: dict[bytes, float]) -> dict[bytes, float]:
    """``evidence`` without word beginnings of which a longer one has more."""
    longer: dict[bytes, float] = {}
    for feature, found in evidence.items():
        for end in range(5, len(feature) if feature.startswith(b"^") else 0):
            longer[feature[:end]] = max(found, longer.get(feature[:end], 0.0))
    return {f: e for f, e in evidence.items() if e >= longer.get(f, 0.0)}


def tagged_windows(examples: DataFrame, halves: list[dict[bytes, float]]) -> DataFrame:
    """Every word of ``examples`` in windows of ``2 * REACH``: ``evidence`` and ``tags`` as
    32-bit numbers, and how many ``times`` the window occurs.

    A window begins up to ``REACH`` words before a word with evidence or a tag, so
    that many are equal; all words between them count as windows without either.
    """
    width = 2 * REACH
    models = [ToxicityModel(half, ()) for half in halves]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, quiet = Counter(), 0
        for batch in batches:
            for text, toxic, half in zip(batch["text"], batch["toxic"], batch["half"]):
                words = text.lower().split()
                found = np.fromiter(map(models[1 - half].of_word.__getitem__, words), "f4", len(words))
                tags = np.zeros(len(words), "f4")
                if toxic:
                    tags[:] = np.fromiter(map(models[half].of_word.__getitem__, words), "f4", len(words)) > 0
                end = 0
                for i in np.flatnonzero((found > 0) | (tags > 0)).tolist():
                    if i >= end:
                        start = max(end, i - REACH)
                        quiet += start - end
                        end = start + width
                        beyond = max(0, end - len(words))
                        seen[tuple(np.pad(part[start:end], (0, beyond)).tobytes() for part in (found, tags))] += 1
                quiet += max(0, len(words) - end)
        seen[bytes(4 * width), bytes(4 * width)] += quiet / width
        yield pd.DataFrame([(*window, float(n)) for window, n in seen.items()], columns=["evidence", "tags", "times"])

    return (examples.mapInPandas(cut, "evidence binary, tags binary, times double")
            .groupBy("evidence", "tags").agg(F.sum("times").alias("times")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of doc_id.

    ``labels(doc_id, toxic)``: rows with a null are not used. Of documents that
    share their smallest shingle hash, mostly copies, one is used, so that a
    passage repeated often is no evidence.
    """
    chosen = (labels.select("doc_id", "toxic").dropna()
              .orderBy(F.xxhash64("doc_id", F.lit(9)), "doc_id", "toxic").limit(sample_rows))
    picked = with_sketch(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "text", "sketch")
    example = F.struct(utf8(F.col("text")).alias("text"), F.col("toxic").cast("int").alias("toxic"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int").alias("half"))
    examples = (picked.groupBy(F.get("sketch", F.lit(0)).alias("key"))
                .agg(F.min_by(example, F.struct("doc_id", "toxic")).alias("row")).select("row.*").persist())
    *halves, evidence = fit_evidence(examples)
    windows = tagged_windows(examples, halves).orderBy("evidence", "tags").collect()
    examples.unpersist()
    if not evidence:
        return ToxicityModel({}, (-4.0, 1.0, 0.0, 0.0, 0.0))
    seen, tags = (np.array([np.frombuffer(w[part], "f4") for w in windows], float).T for part in ("evidence", "tags"))
    return ToxicityModel(evidence, fit_field(seen, tags, np.array([w.times for w in windows])))


def tagged(text: Column, model: ToxicityModel) -> Column:
    """``score`` and ``spans`` of a text; a span is the start and end of a toxic word in characters."""
    @F.pandas_udf("score double, spans array<struct<start: int, end: int>>")
    def tag(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for raw in texts:
            score, toxic = model.tag(raw.lower().split())
            spans = []
            if toxic:
                words = [m.span() for m in _WORD.finditer(raw)]
                spans = [{"start": len(raw[:a].translate(None, _TRAILING)), "end": len(raw[:b].translate(None, _TRAILING))}
                         for a, b in (words[i] for i in toxic)]
            rows.append((score, spans))
        return pd.DataFrame(rows, columns=["score", "spans"])

    return tag(utf8(text))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw a fifth of the labels."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, read_table(spark, base_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), tagged(F.col("text"), model).alias("t"))
            .select("doc_id", "held_out", "t.score", F.when(F.col("t.score") >= 0.5, 1).otherwise(0).alias("predicted"), "t.spans"))
