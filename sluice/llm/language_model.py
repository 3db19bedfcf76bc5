"""A maximum-entropy language model that scores whole texts.

Every word has a class: the most frequent words have one each, the others share
one by their ending. The model gives the chance of the next class by a softmax
over weights of the last class, the class before it (a skip feature) and both
together (hashed), times the word's share of its class. Weights are trained by
distributed gradient steps on how often each class follows each pair of classes.

Word counts cover the whole training text. The commonest words' counts go to
every task; all others are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import stored
from sluice.llm.text import NON_BLANKS, Words, mix, text_bytes, word_groups

#: Words with a class of their own, the end of a text among them, and classes by ending.
OWN, ENDINGS = 128, 128
_CLASSES = OWN + ENDINGS
#: Rows that pairs of classes are hashed to.
_PAIRS = 1 << 9
#: Words whose counts are sent to every task.
COMMON = 1 << 17
#: Gradient steps.
STEPS = 15
#: Words gathered before they are counted together.
_GATHERED = 1 << 21
END = 0x2545F4914F6CDD1D  # stands for the end of a text


@dataclass
class Vocabulary:
    """What every task knows about words."""

    own: np.ndarray  # sorted hashes of the words with classes of their own
    common: np.ndarray  # sorted hashes of the commonest words
    common_counts: np.ndarray

    def classes(self, words: Words) -> np.ndarray:
        last, before = words.data[words.end - 1], words.data[np.maximum(words.end - 2, words.start)]
        ending = mix(last.astype(np.uint64) << np.uint64(8) | before) % np.uint64(ENDINGS)
        at, found = _find(self.own, words.hash)
        return np.where(found, at, OWN + ending.astype(np.int64))

    @property
    def end(self) -> int:
        at, found = _find(self.own, np.array([END], np.uint64))
        return int(at[0]) if found[0] else _CLASSES - 1


@dataclass
class LanguageModel:
    """A trained model; ``counts`` holds how often each word hash occurs."""

    vocabulary: Vocabulary
    counts: DataFrame
    tokens: int
    types: int
    weights: np.ndarray
    class_size: np.ndarray  # tokens plus different words plus one; 1 for a word's own class

    @property
    def rest(self) -> float:
        """Logarithm of the share of a word that was never seen."""
        return float(np.log10(self.tokens + self.types + 1))


def fit_language_model(texts: DataFrame, text: str = "text") -> LanguageModel:
    """Train on every text; each counts its words and one end. A null text counts as empty."""
    texts = texts.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = texts.mapInArrow(_count_words, "word long, ending long, n long")
    counts = stored(counts.groupBy("word", "ending").agg(F.sum("n").alias("n")), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("types")).first()
    common = _commonest(counts).toPandas().sort_values(["n", "word"], ascending=[False, True])
    words = common["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    vocabulary = Vocabulary(np.sort(words[:OWN]), words[order], common["n"].to_numpy(np.int64)[order])

    size = np.ones(_CLASSES)
    shared = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("types")).toPandas()
    size[OWN + shared["ending"].to_numpy(np.int64)] += (shared["n"] + shared["types"]).to_numpy(np.float64)
    own = common.head(OWN)
    np.subtract.at(size, OWN + own["ending"].to_numpy(np.int64), own["n"].to_numpy(np.float64) + 1)

    weights = _train(_contexts(texts, vocabulary))
    return LanguageModel(vocabulary, counts, int(total.tokens), int(total.types), weights, size)


def _commonest(counts: DataFrame) -> DataFrame:
    """At most :data:`COMMON` words: all above a count that few enough reach."""
    step = F.floor(F.log2("n") * 32)
    reached, least = 0, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # at most 2,016 rows
        reached += row["count"]
        if reached > COMMON:
            break
        least = row.step
    return counts.where(step >= least) if least is not None else counts.limit(0)


def score_texts(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text of ``docs``; null counts as empty.

    Columns: key; n_tokens, its words and one end; n_known, those the training
    texts have; base_score, the sum of log10 of their smoothed shares of all
    training tokens; score, log10 of the text's probability by the model. A
    word that training never saw counts as one more word of its class.
    """
    known = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.weights, _log_totals(model.weights), np.log10(model.class_size), model.rest)
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_groups(text_bytes(batch.column("text")), NON_BLANKS):
                rows = batch.slice(words.first, words.last - words.first).select(["row", "key"])
                yield pa.RecordBatch.from_arrays([*rows.columns, *_partial_scores(words, *known.value)], schema=kind)

    kind = pa.schema(
        [("row", pa.int64()), ("key", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64())]
        + [("base_score", pa.float64()), ("score", pa.float64()), ("rare", pa.list_(pa.int64()))]
    )
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("key"), F.col(text).alias("text")
    )
    partial = rows.mapInArrow(
        score, "row long, key long, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    )
    partial = stored(partial, "partial-scores")
    rare = partial.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
    found = rare.join(model.counts.select("word", "n"), "word")
    found = found.groupBy("row").agg(
        F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_score")
    )
    more = F.coalesce("rare_score", F.lit(0.0))
    return partial.drop("rare").join(found, "row", "left").select(
        "key",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )


def _partial_scores(words: Words, vocabulary: Vocabulary, weights, totals, size, rest) -> list[pa.Array]:
    """Counts and scores of each text without its rarer words, and those words."""
    n = words.last - words.first
    doc, before, last, now = _class_runs(words, vocabulary)
    chance = weights[before, now] + weights[_CLASSES + last, now] + weights[_pair_rows(before * _CLASSES + last), now]
    score = np.bincount(doc, (chance - totals[before, last]) / np.log(10), n)

    tokens = words.per_doc + 1
    at, common = _find(vocabulary.common, np.append(words.hash, np.uint64(END)))
    counts = np.where(common, vocabulary.common_counts[at] if len(vocabulary.common_counts) else 0, 0)
    logs = np.log10(counts + 1)
    base = np.bincount(words.doc, logs[:-1], n) + logs[-1] - tokens * rest
    classes = vocabulary.classes(words)
    score += np.bincount(words.doc, np.where(classes < OWN, 0, logs[:-1] - size[classes]), n)

    rare = ~common[:-1]
    cuts = np.concatenate(([0], np.cumsum(np.bincount(words.doc[rare], minlength=n)))).astype(np.int32)
    rare_words = pa.ListArray.from_arrays(pa.array(cuts), pa.array(words.hash[rare].view(np.int64)))
    n_known = np.bincount(words.doc[common[:-1]], minlength=n) + int(common[-1])
    return [pa.array(tokens), pa.array(n_known), pa.array(base), pa.array(score), rare_words]


def _class_runs(words: Words, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every token, ends included: its document, the two classes before it, and its own.

    Before a text stand ends.
    """
    docs = np.arange(words.last - words.first)
    after = np.searchsorted(words.doc, docs, side="right")
    now = np.insert(vocabulary.classes(words), after, vocabulary.end)
    doc = np.insert(words.doc, after, docs)
    last = np.concatenate(([vocabulary.end], now[:-1]))
    before = np.concatenate(([vocabulary.end], last[:-1]))
    before[np.concatenate(([True], doc[1:] != doc[:-1]))] = vocabulary.end
    return doc, before, last, now


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """word, ending, n: how often each word occurs, counted together for many texts."""
    everything = Vocabulary(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
    hashes: list[np.ndarray] = []
    endings: list[np.ndarray] = []
    texts = 0

    def counted() -> pa.RecordBatch:
        word, first, n = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
        ending = np.concatenate(endings)[first]
        return pa.RecordBatch.from_pydict({"word": word.view(np.int64), "ending": ending, "n": n})

    for batch in batches:
        texts += batch.num_rows
        for words in word_groups(text_bytes(batch.column("text")), NON_BLANKS):
            hashes.append(words.hash)
            endings.append(everything.classes(words) - OWN)
            if sum(map(len, hashes)) >= _GATHERED:
                yield counted()
                hashes, endings = [], []
    if hashes:
        yield counted()
    if texts:
        end = np.array([END], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_pydict({"word": end, "ending": np.zeros(1, np.int64), "n": np.array([texts])})


def _contexts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """A row for each pair of classes that occurs: pair, next and n, which classes follow it how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: list[np.ndarray] = []
        for batch in batches:
            for words in word_groups(text_bytes(batch.column("text")), NON_BLANKS):
                _, before, last, now = _class_runs(words, vocabulary)
                runs.append((before * _CLASSES + last) * _CLASSES + now)
                if sum(map(len, runs)) >= _GATHERED:
                    yield counted(runs)
                    runs = []
        if runs:
            yield counted(runs)

    def counted(runs: list[np.ndarray]) -> pa.RecordBatch:
        run, n = np.unique(np.concatenate(runs), return_counts=True)
        return pa.RecordBatch.from_pydict({"run": run, "n": n})

    runs = texts.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    pair, following = F.floor(F.col("run") / _CLASSES).alias("pair"), F.col("run") % _CLASSES
    rows = runs.select(pair, following.alias("next"), "n").groupBy("pair")
    return stored(rows.agg(F.collect_list("next").alias("next"), F.collect_list("n").alias("n")), "class-pairs")


def _train(contexts: DataFrame) -> np.ndarray:
    """Weights by gradient steps, each summed over all pairs of classes by the tasks."""
    spark = contexts.sparkSession
    contexts = contexts.coalesce(6)  # at most 65,536 rows, whatever the corpus
    weights = np.zeros((2 * _CLASSES + _PAIRS, _CLASSES), np.float32)
    observed = _summed(contexts, None)
    follows = observed[_CLASSES : 2 * _CLASSES]
    share = (follows.sum(axis=0) + 1) / (follows.sum() + _CLASSES)
    weights[_CLASSES : 2 * _CLASSES] = np.log((follows + 20 * share) / (follows.sum(axis=1, keepdims=True) + 20))
    for _ in range(STEPS):
        sent = spark.sparkContext.broadcast(weights)
        expected = _summed(contexts, sent)
        sent.unpersist()
        weights = weights + ((observed - expected) / (observed + expected + 5)).astype(np.float32)
    return weights


def _summed(contexts: DataFrame, weights) -> np.ndarray:
    """How often classes follow each feature: as counted, or as the weights expect."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((2 * _CLASSES + _PAIRS, _CLASSES))
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                pair = part.column("pair").to_numpy()
                following, n = part.column("next"), part.column("n").flatten().to_numpy()
                row = np.repeat(np.arange(len(pair)), following.value_lengths().to_numpy())
                counts = np.zeros((len(pair), _CLASSES))
                counts[row, following.flatten().to_numpy()] = n
                if weights is not None:
                    odds = _odds(weights.value, pair)
                    chance = np.exp(odds - odds.max(axis=1, keepdims=True))
                    counts = chance * (counts.sum(axis=1, keepdims=True) / chance.sum(axis=1, keepdims=True))
                for rows in (pair // _CLASSES, _CLASSES + pair % _CLASSES, _pair_rows(pair)):
                    np.add.at(out, rows, counts)
        yield pa.RecordBatch.from_pydict({"sums": [out.astype(np.float32).tobytes()]})

    total = np.zeros((2 * _CLASSES + _PAIRS, _CLASSES))
    for row in contexts.mapInArrow(add, "sums binary").collect():
        total += np.frombuffer(row.sums, np.float32).reshape(total.shape)
    return total


def _odds(weights: np.ndarray, pair: np.ndarray) -> np.ndarray:
    return weights[pair // _CLASSES] + weights[_CLASSES + pair % _CLASSES] + weights[_pair_rows(pair)]


def _log_totals(weights: np.ndarray) -> np.ndarray:
    """Logarithm of the softmax denominator after each pair of classes."""
    out = np.empty(_CLASSES**2)
    for at in range(0, len(out), 4096):
        odds = _odds(weights, np.arange(at, at + 4096))
        most = odds.max(axis=1)
        out[at : at + 4096] = most + np.log(np.exp(odds - most[:, None]).sum(axis=1))
    return out.reshape(_CLASSES, _CLASSES)


def _pair_rows(pair: np.ndarray) -> np.ndarray:
    """The weight row that a pair of classes is hashed to."""
    return 2 * _CLASSES + (mix(pair.astype(np.uint64)) % np.uint64(_PAIRS)).astype(np.int64)


def _find(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``values`` in the sorted array ``known``, and whether they are there."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values
