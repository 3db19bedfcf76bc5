"""Text quality by the votes of similar labelled texts.

A text is counted in words, hashed to a few hundred columns, and in characters: how
often each run of three character kinds (small letter, capital, digit, blank, line
end, sign and so on) occurs, and how often a word repeats the one before. These
counts are weighted, projected to the few directions in which a sample of labelled texts differs most, and
compared with every vector of that sample by cosine. The most similar labelled
texts vote, each with its similarity.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from sluice.llm.storage import stored
from sluice.llm.text import NON_BLANKS, text_bytes, word_groups

#: Labelled texts of each class that are sent to every task.
PER_CLASS = 2_000
#: Dimensions of the projected vectors, voting neighbours, and vectors compared at once.
DIMENSIONS, NEIGHBOURS, BLOCK = 32, 15, 512
_KINDS, _WORDS = 12, 512
_FEATURES = _KINDS**3 + 1 + _WORDS


def _kind(byte: int) -> int:
    char = chr(byte)
    if byte >= 0xC0:
        return 8  # a letter beyond ASCII
    if byte >= 0x80:
        return 9  # the rest of one
    if char.isalpha():
        return 1 if char.islower() else 2
    if char.isdigit():
        return 3
    return {" ": 4, "\t": 4, "\n": 5, ".": 6, "?": 6, "!": 11, ",": 7, ";": 7, ":": 7, "'": 7, '"': 7, "-": 7, "(": 7, ")": 7}.get(char, 10)


_KIND = np.array([_kind(b) for b in range(256)], np.int64)


@dataclass
class Neighbours:
    """Labelled vectors and the projection that made them."""

    weight: np.ndarray  # of each feature
    centre: np.ndarray
    axes: np.ndarray  # features by dimensions
    vectors: np.ndarray  # unit vectors of the labelled texts
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        scaled = counts.copy()
        _scale(scaled, self.weight)
        scaled -= self.centre
        return _unit(scaled @ self.axes)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 in the votes on each row of counts."""
        out = np.empty(len(counts))
        k = min(NEIGHBOURS, len(self.labels))
        for i in range(0, len(counts), BLOCK):
            cosine = self.project(counts[i : i + BLOCK]) @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            vote = np.exp(8 * np.take_along_axis(cosine, near, axis=1))
            good = (vote * self.labels[near]).sum(axis=1)
            out[i : i + BLOCK] = good / np.maximum(good + (vote * (1 - self.labels[near])).sum(axis=1), 1e-300)
        return out


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> Neighbours | None:
    """Learn from the texts of ``docs`` that ``labels`` marks 0 or 1 by ``key``; None when there is none.

    At most :data:`PER_CLASS` different texts of each label are used, those with the
    smallest hashes. A text with both labels counts for each by its share of the rows.
    Null texts count as empty, and rows without a label or key are left out.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    marks = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    # Only hashes of texts are joined with labels, and only chosen texts are read again.
    marked = docs.select(F.col(key).alias("key"), F.xxhash64(content).alias("digest")).join(marks, "key")
    texts = stored(marked.groupBy("digest").agg(F.avg("label").alias("label")), "labels")
    bad, good = (texts.where(part).orderBy("digest").limit(PER_CLASS) for part in ("label < 0.5", "label >= 0.5"))
    chosen = F.broadcast(stored(bad.unionByName(good), "chosen"))
    rows = docs.select(content.alias("text"), F.xxhash64(content).alias("digest")).join(chosen, "digest")
    found = rows.groupBy("digest", "label").agg(F.first("text").alias("text")).select("digest", "label", _counts("text").alias("counts")).collect()
    if not found:
        return None
    found.sort(key=lambda r: r.digest)
    scaled = np.empty((len(found), _FEATURES), np.float32)
    for row, r in zip(scaled, found):
        row[:] = np.frombuffer(zlib.decompress(r.counts), np.float32)
    weight = np.log((1 + len(found)) / (1 + np.count_nonzero(scaled, axis=0))).astype(np.float32) + 1
    _scale(scaled, weight)
    centre = scaled.mean(axis=0)
    scaled -= centre
    axes = np.linalg.eigh(scaled.T @ scaled)[1][:, -DIMENSIONS:].astype(np.float32)
    return Neighbours(weight, centre, axes, _unit(scaled @ axes), np.array([r.label for r in found], np.float64))


def _scale(counts: np.ndarray, weight: np.ndarray) -> None:
    """Turn counts into weighted roots of their shares, in place."""
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    np.sqrt(counts, out=counts)
    counts *= weight


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def quality_score(model: Neighbours | None, text: Column, docs: DataFrame) -> Column:
    """How likely each text has label 1, from 0 to 1; 0.5 without a model. A null text counts as empty."""
    if model is None:
        return F.lit(0.5)
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def score(column: pa.Array) -> pa.Array:
        found = [known.value.score(c) for c in text_counts(column)]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return score.asNondeterministic()(text)  # so that a filter on it does not run it twice


def text_counts(column: pa.Array):
    """A row of counts for each text, for groups of texts."""
    texts = text_bytes(column)
    for words in word_groups(texts, NON_BLANKS):
        n = words.last - words.first
        out = np.zeros((n, _FEATURES), np.float32)
        for i, text in enumerate(texts[words.first : words.last]):
            kind = _KIND[np.frombuffer(text, np.uint8)]
            if len(kind) > 2:
                runs = kind[:-2] * _KINDS**2 + kind[1:-1] * _KINDS + kind[2:]
                out[i, : _KINDS**3] = np.bincount(runs, minlength=_KINDS**3)
        again = (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])
        out[:, _KINDS**3] = 5 * np.bincount(words.doc[1:][again], minlength=n)
        column = words.doc * _WORDS + (words.hash % np.uint64(_WORDS)).astype(np.int64)
        out[:, -_WORDS:] = np.bincount(column, minlength=n * _WORDS).reshape(n, _WORDS)
        yield out


@F.arrow_udf(BinaryType())
def _counts(column: pa.Array) -> pa.Array:
    return pa.array([zlib.compress(row.tobytes(), 1) for part in text_counts(column) for row in part], pa.binary())
