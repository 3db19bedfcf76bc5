"""Identifies the language of texts and pages from several kinds of evidence.

Bayes' rule combines how likely a text is in each language, the language that
markup declares, the one that a web address names, and how common each language
is on the host. Host shares are smoothed with those of the host's domain, and
these with the shares over all rows, so a host with few pages follows its domain.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import stored
from sluice.llm.text import LETTERS, text_bytes, word_groups
from sluice.plans.materialize import broadcast_if_small

#: A language that none of the given ones explains.
UNKNOWN = "und"
#: Cells that byte trigrams are hashed to.
_CELLS = 1 << 14
#: Neighbouring trigrams depend on each other, so a long text counts as this many.
_LONGEST = 40
#: Chance that markup, or an address, names the right language when it names one.
DECLARED_RIGHT, ADDRESS_RIGHT = 0.95, 0.9
#: Rows that the shares of the next wider level count for, and the share of unknown languages.
_SMOOTHING, _UNKNOWN_SHARE = 10.0, 1e-4


def page_text(html: Column) -> Column:
    """The text of a page, without scripts, styles, comments and tags."""
    hidden = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>|&#?\w+;"
    return F.regexp_replace(html, hidden, " ")


def markup_language(html: Column) -> Column:
    """The two-letter language that the ``html`` tag declares, or an empty string."""
    return F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([a-z]{2})\b""", 1))


def address_language(url: Column) -> Column:
    """The two-letter code that a web address names as its first folder, first host label or top domain."""
    codes = [
        F.regexp_extract(url, pattern, 1)
        for pattern in (r"(?i)^\w+://[^/]*/([a-z]{2})(?:[/?#]|$)", r"(?i)^\w+://([a-z]{2})\.", r"(?i)^\w+://[^/:?#]*\.([a-z]{2})(?:[/:?#]|$)")
    ]
    return F.lower(F.coalesce(*(F.nullif(c, F.lit("")) for c in codes), F.lit("")))


def address_host(url: Column) -> Column:
    """The host of a web address in small letters, or an empty string."""
    return F.lower(F.regexp_extract(url, r"^\w+://([^/:?#]*)", 1))


def fit_languages(texts: DataFrame, languages: Sequence[str], text: Column, language: Column) -> np.ndarray:
    """Logarithms of how common each hashed byte trigram is in each language.

    Counts all ``texts`` whose ``language`` is one of ``languages``; a language
    without texts gets even chances.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), _CELLS), np.int64)
        for batch in batches:
            spoken = batch.column("language").to_numpy(zero_copy_only=False)
            for first, doc, cells in trigrams(text_bytes(batch.column("text"))):
                total += np.bincount(spoken[first + doc] * _CELLS + cells, minlength=total.size).reshape(total.shape)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": at, "n": total.ravel()[at]})

    known = F.array_position(F.array(*map(F.lit, languages)), language).cast("long") - 1
    rows = texts.select(text.alias("text"), known.alias("language")).where("text is not null and language >= 0")
    found = rows.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(len(languages) * _CELLS)
    total[found["cell"].to_numpy(np.int64)] = found["n"].to_numpy(np.float64)
    total = total.reshape(len(languages), _CELLS) + 0.1
    return np.log(total / total.sum(axis=1, keepdims=True))


def trigrams(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First text of a group, then text and hashed cell of each byte trigram around a letter."""
    for words in word_groups(texts, LETTERS):
        data = words.data.astype(np.uint32)
        inside = np.flatnonzero(data[1:-1]) + 1
        code = (data[inside - 1] << 16 | data[inside] << 8 | data[inside + 1]) * np.uint32(0x9E3779B1)
        doc = np.repeat(np.arange(words.last - words.first), np.diff(np.searchsorted(inside, words.origin)))
        yield words.first, doc, (code >> np.uint32(18)).astype(np.int64)


def with_language(
    rows: DataFrame,
    model: np.ndarray,
    languages: Sequence[str],
    text: Column,
    host: Column,
    declared: Column | None = None,
    address: Column | None = None,
    language: str = "language",
    certainty: str = "certainty",
) -> DataFrame:
    """``rows`` with the likeliest language, one of ``languages`` or :data:`UNKNOWN`, and its probability.

    Columns that already have the names ``language`` and ``certainty`` are replaced.

    Evidence that is null, empty or names another language says nothing. A
    text without letters leaves the decision to the other evidence.
    Where nothing speaks for any language, the shares of all rows decide.
    """
    names = [*languages, UNKNOWN]
    clues = _text_clues(rows, model)(text)
    for named, right in ((declared, DECLARED_RIGHT), (address, ADDRESS_RIGHT)):
        if named is not None:
            clues = F.zip_with(clues, _named(named, languages, right), lambda a, b: a + b)
    clued = rows.select(F.struct("*").alias("row"), F.coalesce(host, F.lit("")).alias("host"), clues.alias("clues"))
    shares = _host_shares(clued, len(names))
    joined = clued.join(broadcast_if_small(shares.withColumnRenamed("host", "shared_host")), F.col("host") == F.col("shared_host"))
    odds = joined.withColumn("odds", F.zip_with("clues", "shares", lambda a, b: a + F.log(b)))
    best = odds.withColumn("best", F.array_max("odds"))
    sure = 1 / F.aggregate("odds", F.lit(0.0), lambda n, x: n + F.exp(x - F.col("best")))
    name = F.element_at(F.array(*map(F.lit, names)), F.array_position("odds", F.col("best")).cast("int"))
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in (language, certainty)]
    return best.select(*kept, name.alias(language), sure.alias(certainty))


def _text_clues(rows: DataFrame, model: np.ndarray):
    known = rows.sparkSession.sparkContext.broadcast(np.vstack((model, np.full(_CELLS, -np.log(_CELLS)))))

    @F.arrow_udf("array<double>")
    def clues(column: pa.Array) -> pa.Array:
        texts = text_bytes(column)
        out = np.zeros((len(texts), len(known.value)))
        for first, doc, cells in trigrams(texts):
            n = int(doc[-1]) + 1 if len(doc) else 0
            size = np.maximum(np.bincount(doc, minlength=n), 1)
            for i, chances in enumerate(known.value):
                out[first : first + n, i] = np.bincount(doc, chances[cells], n) * np.minimum(1, _LONGEST / size)
        return pa.array(list(out), pa.list_(pa.float64()))

    return clues.asNondeterministic()


def _named(code: Column, languages: Sequence[str], right: float) -> Column:
    """What a named language says about each: nothing unless it is one of ``languages``."""
    known = F.coalesce(code.isin(*languages), F.lit(False))
    wrong = (1 - right) / len(languages)
    each = [F.when(known, F.when(code == name, np.log(right)).otherwise(np.log(wrong))).otherwise(0.0) for name in languages]
    return F.array(*each, F.when(known, np.log(wrong)).otherwise(0.0))


def _host_shares(clued: DataFrame, n: int) -> DataFrame:
    """host, shares: how common each language is on a host, by the rows' own clues."""
    best = F.array_max("clues")
    weights = F.transform("clues", lambda x: F.exp(x - best))
    likely = clued.select("host", weights.alias("w")).withColumn("all", F.aggregate("w", F.lit(0.0), lambda a, x: a + x))
    sums = [F.sum(F.col("w")[i] / F.col("all")).alias(f"n{i}") for i in range(n)]
    domain = F.regexp_extract("host", r"([^.]*\.?[^.]*)$", 1)
    hosts = stored(likely.groupBy("host").agg(*sums).withColumn("domain", domain), "hosts")
    again = [F.sum(f"n{i}").alias(f"n{i}") for i in range(n)]
    total = hosts.agg(*again).first()
    seen = [float(x or 0) for x in total]
    everywhere = [F.lit((x + 1) / (sum(seen) + n)) for x in seen[:-1]] + [F.lit(_UNKNOWN_SHARE)]

    def smoothed(wider: list[Column]) -> list[Column]:
        rows = reduce(lambda a, b: a + b, (F.col(f"n{i}") for i in range(n)))
        return [(F.col(f"n{i}") + _SMOOTHING * wider[i]) / (rows + _SMOOTHING) for i in range(n)]

    domains = hosts.groupBy("domain").agg(*again).select("domain", F.array(*smoothed(everywhere)).alias("wider"))
    return stored(
        hosts.join(domains, "domain").select("host", F.array(*smoothed([F.col("wider")[i] for i in range(n)])).alias("shares")),
        "host-shares",
    )
