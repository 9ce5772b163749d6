"""Text quality from weak labels.

Simple rules vote on every document: good, bad or no opinion. How reliable each rule is follows
from how the rules agree, by expectation-maximisation over the counts of all vote patterns. The
resulting posterior labels train a linear scorer on hashed features of the text, which decides.
No hand-made labels are used.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from operator import eq
from unicodedata import category
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.storage import stored

GOOD, BAD, NO_OPINION = 1, 0, 2
RULES = ("symbols", "capitals", "variety", "marked", "repeated")
# Kinds of characters. Plain signs are those of ordinary prose.
OTHER, SPACE, SIGN, SMALL, CAPITAL, LETTER, DIGIT = range(7)
PLAIN_SIGNS = ".,;:'\"()?-"


@cache
def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    of_category = {"Lu": CAPITAL, "Ll": SMALL, "Lo": SMALL, "Lt": LETTER, "Lm": LETTER, "Nd": DIGIT, "Nl": DIGIT, "No": DIGIT}
    kinds = np.array([of_category.get(category(chr(c)), OTHER) for c in range(0x110000)], np.uint8)
    kinds[[ord(c) for c in " \t\n\x0b\x0c\r"]] = SPACE
    kinds[[ord(c) for c in PLAIN_SIGNS]] = SIGN
    return kinds


def _characters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a text and their kinds."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return points, character_kinds()[points]


def rule_votes(text: str | None) -> tuple[int, ...]:
    """One vote per rule of :data:`RULES`: 1 good, 0 bad, 2 no opinion. Texts without letters are
    bad to all, NULL too."""
    points, kinds = _characters(text or "")
    sizes = np.bincount(kinds, minlength=7)
    letters = int(sizes[[SMALL, CAPITAL, LETTER]].sum())
    if not letters:
        return (BAD,) * len(RULES)
    words = text.encode("utf-8", "replace").split()
    count = len(words)
    # Words that end in two signs, or in a bar.
    signs = (kinds == SIGN) | (kinds == OTHER)
    ends = np.flatnonzero((kinds != SPACE) & np.r_[kinds[1:] == SPACE, True])
    marked = signs[ends] & (((ends > 0) & signs[ends - 1]) | (points[ends] == ord("|")))

    def vote(bad: bool, good: bool) -> int:
        return BAD if bad else GOOD if good else NO_OPINION

    symbols, capitals = sizes[OTHER] / len(points), sizes[CAPITAL] / letters
    variety, marks = len(set(words)) / count, int(marked.sum()) / count
    repeated = sum(map(eq, words, words[1:])) / count
    return (
        vote(symbols > 0.08, symbols < 0.02),
        vote(capitals > 0.5, capitals < 0.15),
        vote(count >= 50 and variety < 0.2, count >= 50 and variety > 0.35),
        vote(marks > 0.3, marks < 0.05),
        vote(count >= 20 and repeated > 0.3, repeated < 0.05),
    )


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Posterior probability of "good" per vote pattern, and each rule's vote rates by true class.

    ``patterns`` has a row per distinct combination of votes, ``counts`` its documents. The first
    class is good text. Each rule sees one kind of bad text, so there is a bad class per rule,
    which starts from the documents that the rule calls bad. What no rule objects to is good, so
    that short texts, on which most rules have no opinion, form no bad class of their own. The
    rates are smoothed so that no rule becomes infallible.
    """
    bad = (patterns == BAD).astype(float)
    opposed = bad.any(axis=1)
    good = np.where(opposed, 0.1, 1.0)
    kinds = (bad + 1e-3) / (bad + 1e-3).sum(axis=1, keepdims=True)
    belongs = np.vstack([good, (1 - good) * kinds.T])
    votes = np.stack([patterns == v for v in (BAD, GOOD, NO_OPINION)], axis=2).astype(float)
    for _ in range(rounds):
        weight = belongs * counts
        rates = np.einsum("cp,prv->crv", weight, votes) + 0.1
        rates /= rates.sum(axis=2, keepdims=True)
        share = (weight.sum(axis=1) + 0.1) / (counts.sum() + 0.1 * len(weight))
        score = np.log(share)[:, None] + np.einsum("prv,crv->cp", votes, np.log(rates))
        updated = np.exp(score - score.max(axis=0))
        updated /= updated.sum(axis=0)
        updated[:, ~opposed] = np.eye(len(updated))[:, :1]
        settled = np.abs(updated - belongs).max() < 1e-6
        belongs = updated
        if settled:
            break
    return belongs[0], rates


def word_shapes(text: str | None) -> list[bytes]:
    """Words of the text as they look: capitals become ``A``, small letters ``a``, digits ``0``,
    runs of them one sign (two for capitals); every other sign stays. A word equal to the next one
    is ``=``."""
    text = text or ""
    points, kinds = _characters(text)
    if not len(points):
        return []
    looks = points.copy()
    for kind, sign in ((CAPITAL, "A"), (SMALL, "a"), (DIGIT, "0")):
        looks[kinds == kind] = ord(sign)
    run = np.isin(kinds, (CAPITAL, SMALL, DIGIT)) & np.r_[False, kinds[1:] == kinds[:-1]]
    dropped = run & ((kinds != CAPITAL) | np.r_[False, run[:-1]])
    shapes = looks[~dropped].tobytes().decode("utf-32-le", "replace").encode("utf-8", "replace").split()
    words = text.encode("utf-8", "replace").split()
    return [b"=" if same else shape for shape, same in zip(shapes, [*map(eq, words, words[1:]), False], strict=False)]


def shape_buckets(text: str | None, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed word shapes of a text and the share of its words that have them."""
    shapes = Counter(word_shapes(text))
    places = np.fromiter(map(crc32, shapes), np.int64, len(shapes)) % buckets
    found, where = np.unique(places, return_inverse=True)
    shares = np.bincount(where, np.fromiter(shapes.values(), float, len(shapes)), len(found))
    return found, shares / max(shares.sum(), 1)


@dataclass
class QualityScorer:
    """Weights of hashed word shapes; plain numbers, so any session can send it to its tasks."""

    weights: np.ndarray
    intercept: float
    train_rows: int

    def score(self, text: str | None) -> float:
        """Probability that the text is good."""
        places, shares = shape_buckets(text, len(self.weights))
        return float(1 / (1 + np.exp(-(self.weights[places] @ shares + self.intercept))))


def fit_quality_scorer(
    docs: DataFrame, text_col: str = "text", train_rows: int = 20_000, buckets: int = 1 << 14, id_col: str = "doc_id"
) -> QualityScorer | None:
    """Train the scorer on the posterior labels of about ``train_rows`` documents at most.

    The rules vote on every document and the label model sees all votes; only the linear scorer
    is fitted on a bounded sample, taken by a hash of id and text: a text with very many copies
    has its share of the sample and no more. Without both good and bad documents among the labels
    there is nothing to learn and the result is None.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes = Counter(rule_votes(text.as_py()) for batch in batches for text in batch.column(0))
        columns = [pa.array([list(v) for v in votes], pa.list_(pa.int32())), pa.array(list(votes.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["votes", "documents"])

    tallied = docs.select(F.col(text_col)).mapInArrow(tally, "votes array<int>, documents long")
    found = tallied.groupBy("votes").agg(F.sum("documents").alias("documents")).collect()
    if not found:
        return None
    patterns = np.array([r["votes"] for r in found])
    counts = np.array([r["documents"] for r in found], float)
    posterior, _ = fit_label_model(patterns, counts)
    if (posterior > 0.5).all() or (posterior < 0.5).all():
        return None
    good = {tuple(p): float(v) for p, v in zip(patterns.tolist(), posterior, strict=True)}
    share = min(1.0, train_rows / counts.sum())

    def example(text: str | None) -> tuple:
        chance = good[rule_votes(text)]
        places, shares = shape_buckets(text, buckets)
        return SparseVector(buckets, places, shares), float(chance > 0.5), abs(2 * chance - 1)

    kind = StructType().add("features", VectorUDT()).add("label", "double").add("certainty", "double")
    # Stored, so that the passes of the fit don't measure the texts again.
    chosen = docs.where(F.pmod(F.xxhash64(id_col, text_col), F.lit(1_000_000)) < int(share * 1_000_000))
    examples = chosen.select(F.udf(example, kind, useArrow=False)(text_col).alias("example")).select("example.*")
    sample = stored(examples, "quality-sample")
    model = LogisticRegression(weightCol="certainty", regParam=1e-4, maxIter=30).fit(sample)
    return QualityScorer(model.coefficients.toArray(), float(model.intercept), model.summary.predictions.count())


def score_quality(docs: DataFrame, model: QualityScorer | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``__good``, the scored probability that the text is good (1 without a model)."""
    if model is None:
        return docs.withColumn("__good", F.lit(1.0))

    @F.arrow_udf("double")
    def good(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    return docs.withColumn("__good", good(F.col(text_col)))
