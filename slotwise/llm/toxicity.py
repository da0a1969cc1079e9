"""Toxic documents and the sentences that make them so.

Labels say which documents are toxic, not which sentences.  A document is toxic
if at least one of its sentences is: its score is the noisy-or of its sentences'
scores, 1 - (1 - p1)(1 - p2)...  The sentence model, a logistic model over words,
is trained through that formula from document labels alone, and then also names
the offending sentences.

A score must not grow with length alone.  So sentences without a known word say
nothing, and one leak term per document stands for what the words don't explain.
Faint doubts about thousands of clean sentences would still add up to certainty:
only sentences that are toxic by themselves add up, and a document without any
has the score of its worst sentence.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.words import filled
from slotwise.session import write_and_read

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W_]+")


# Beginnings of words that count besides the words, so that inflected forms are known too.
STEMS = (5, 6, 7, 8)


def features(word: str) -> list[str]:
    """The word and its stems, which end in ``*``."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


@dataclass(frozen=True)
class ToxicityModel:
    """``bias`` of a sentence with known words, the weight of each word or stem that
    counts, and ``leak``, the log-odds of a document without known words."""

    bias: float
    weights: dict[str, float]
    leak: float = -20.0

    def scorer(self) -> Callable[[str], list[tuple[int, int, float]]]:
        """A function that gives (start, end, log-odds) of every sentence with known words."""
        @lru_cache(1 << 16)
        def weight(word: str) -> float:
            return sum(self.weights.get(f, 0.0) for f in features(word))

        def score(text: str) -> list[tuple[int, int, float]]:
            return [(m.start(), m.end(), self.bias + known) for m in SENTENCE.finditer(text)
                    if (known := sum(map(weight, dict.fromkeys(WORD.findall(m[0].lower())))))]

        return score

    def document_score(self, log_odds: list[float]) -> float:
        """The score of a document from those of its sentences with known words."""
        offending = [z for z in log_odds if z >= 0] or [max([self.leak, *log_odds])]
        return -math.expm1(-sum(math.log1p(math.exp(z)) if z < 30 else z for z in offending))


def _softplus(z):
    return np.logaddexp(0, z)


def _sigmoid(z):
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(z)))


def fit_noisy_or(bags: list[list[list[int]]], toxic: np.ndarray, n_words: int, steps: int = 600,
                 rate: float = 0.1, ridge: float = 1e-5) -> tuple[float, float, np.ndarray]:
    """Bias, leak and word weights that make the noisy-or of sentence scores fit the labels.

    ``bags[d]`` has the word numbers of each sentence of document ``d`` with any
    known word or stem.
    """
    doc = np.array([d for d, bag in enumerate(bags) for _ in bag], dtype=np.int64)
    word = np.array([w for bag in bags for s in bag for w in s], dtype=np.int64)
    row = np.repeat(np.arange(len(doc)), [len(s) for bag in bags for s in bag])
    theta = np.zeros(n_words + 2)
    theta[-2:] = -4.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1):
        bias, leak = theta[-2:]
        z = bias + np.bincount(row, theta[word], minlength=len(doc))
        total = np.bincount(doc, _softplus(z), minlength=len(bags)) + _softplus(leak)
        # The loss is -log(1 - exp(-total)) for toxic documents, total for the others.
        slope = np.where(toxic, -1 / np.expm1(np.clip(total, 1e-9, 700)), 1.0)
        dz = slope[doc] * _sigmoid(z)
        grad = np.append(np.bincount(word, dz[row], minlength=n_words),
                         [dz.sum(), slope.sum() * _sigmoid(leak)]) / len(bags)
        grad[:-2] += ridge * theta[:-2]
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad ** 2
        theta = theta - rate * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.999 ** t)) + 1e-8)
    return float(theta[-2]), float(theta[-1]), theta[:-2]


def train_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000,
                   max_words: int = 2_000, min_documents: int = 5, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Train on at most ``max_documents`` of the labelled documents, picked by a hash of
    their ids, with the ``max_words`` words and stems that tell most about the label.

    One counts if it occurs in ``min_documents`` of them.  Rows with a null id or
    label are left out; an id with several labels is toxic if any of them says so.
    Without labelled documents every score is near zero.
    """
    picked = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("_toxic"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_documents))
    texts = docs.select(F.col(id_col).alias("_id"), filled(F.col(text_col)).alias("text"))
    sample = texts.join(F.broadcast(picked), "_id").select("text", (F.col("_toxic") == 1).alias("toxic"))

    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)))
    n_toxic, n_clean = (sample.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first())
    if not n_toxic or not n_clean:
        return ToxicityModel(-20.0, {})
    stems = F.array_compact(F.array("word", *[
        F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEMS]))
    counts = write_and_read(
        sample.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(
            F.count_if("toxic").alias("a"), F.count_if(~F.col("toxic")).alias("b"))
        .select(F.explode(stems).alias("word"), "a", "b").groupBy("word")
        .agg(F.sum("a").alias("a"), F.sum("b").alias("b")), "word-labels")
    in_toxic, in_clean = counts.agg(F.sum("a"), F.sum("b")).first()
    share = (in_toxic or 0) / max((in_toxic or 0) + (in_clean or 0), 1)
    if not 0 < share < 1:
        return ToxicityModel(-20.0, {})
    expected = (F.col("a") + F.col("b")) * share
    chi = F.pow(F.col("a") - expected, 2) / (expected * (1 - share))
    known = [r["word"] for r in counts.where(F.col("a") + F.col("b") >= min_documents)
             .orderBy(chi.desc(), "word").limit(max_words).select("word").collect()]
    number = {w: i for i, w in enumerate(known)}

    @F.arrow_udf("array<array<int>>")
    def bags(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            found = [sorted(number[f] for w in set(WORD.findall(s.lower())) for f in features(w) if f in number)
                     for s in SENTENCE.findall(text)]
            out.append([f for f in found if f])
        return pa.array(out, pa.list_(pa.list_(pa.int32())))

    rows = sample.select("toxic", bags("text").alias("bag")).collect()
    rows.sort(key=lambda r: (r["bag"], r["toxic"]))  # the same sums in every run
    bias, leak, weights = fit_noisy_or(
        [r["bag"] for r in rows], np.array([r["toxic"] for r in rows]), len(known))
    return ToxicityModel(bias, {w: float(x) for w, x in zip(known, weights) if abs(x) > 0.01}, leak)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct of ``score`` (0 to 1) and ``sentences``: ``start``, ``end`` (code points) and
    ``score`` of each sentence that is toxic by itself.  A null text counts as empty, and an
    empty text has the score 0."""
    @F.arrow_udf("struct<score: double, sentences: array<struct<start: int, end: int, score: double>>>")
    def scored(texts: pa.Array) -> pa.Array:
        score, out = model.scorer(), []
        for text in texts.to_pylist():
            found = score(text or "")
            out.append({"score": model.document_score([z for _, _, z in found]) if text else 0.0, "sentences": [
                {"start": a, "end": b, "score": float(_sigmoid(z))} for a, b, z in found if z >= 0]})
        return pa.array(out, pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.struct(
            [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))]))

    return scored(text)
