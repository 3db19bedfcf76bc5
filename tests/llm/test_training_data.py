"""Training-data operators against brute force, round trips and held-out rows.

All texts, addresses and vectors here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluice.llm import contamination, language, licenses, packing, quality, token_files, vectors, warc
from sluice.llm.elias_fano import EliasFano
from sluice.llm.jobs import word_tokenizer
from sluice.llm.language_model import fit_language_model, score_texts
from sluice.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from sluice.llm.storage import new_folder, stored
from sluice.llm.tokens import encoder
from sluice.llm.vectors import nearest_vectors

WORDS = "river stone window copper garden silent morning paper basket harbour lantern meadow orchid pepper".split()


@pytest.fixture(autouse=True, scope="module")
def _shared_folder(spark):
    # Python workers of a local session import the library from the working folder.
    assert os.path.isdir("sluice")


def prose(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(60)) for _ in range(n))


def odd_documents(spark):
    """Null and empty texts, repeated rows and keys, a long text, and columns named like results."""
    rows = [(1, "One, two three."), (1, "One, two three."), (2, None), (None, "It's  a\ttest\x85é"), (3, ""), (4, prose(1, 6000)), (1, "Other")]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, row string, score int")


def empty_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.mark.parametrize("count", [0, 1, 255, 256, 2000])
def test_elias_fano_gives_values_back(count):
    values = np.sort(np.random.default_rng(count).integers(-(2**61), 2**61, count))
    coded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert np.array_equal(coded.decode(), values)
    assert [coded[i] for i in range(0, count, 97)] == values[::97].tolist()


def test_words_are_encoded_as_in_the_whole_text():
    encode = encoder(word_tokenizer())
    decomposed = ["cafe\u0301", "a cafe\u0301, Cafe\u0301! n\u0303 o\u0308\u0304.", "x\u0301\u0323 e.\u0301", "cafe\u1c8a"]
    for text in ["It's 12 Ünï—x don't I'LL ß ẞ İ Σς á ́b x\x85y 日本 語 a\x1cb", "", " ", "ABC...!!! ///", "<|endoftext|> a", prose(2, 300), *decomposed]:
        assert encode.encode(text).tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark):
    docs, encode = odd_documents(spark), encoder(word_tokenizer())
    files = token_files.write_token_files(docs, new_folder(spark, "ids"), word_tokenizer(), 1)
    found = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    expected = [(r.doc_id, encode.encode(r.text or "").tolist() + [1]) for r in docs.collect()]
    assert Counter((r.key, tuple(np.frombuffer(r.ids, "<u4"))) for r in found) == Counter((k, tuple(i)) for k, i in expected)
    assert [r.key for r in found] == [None, 1, 1, 1, 2, 3, 4]
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:i]) for i in range(len(found))]
    none = token_files.write_token_files(empty_documents(spark), new_folder(spark, "ids"), word_tokenizer(), 1)
    assert token_files.read_token_files(none).count() == 0


def test_packing_places_every_id_once(spark):
    pieces = packing.token_pieces(odd_documents(spark), word_tokenizer(), 2, 512)
    packed = packing.pack(pieces, 512).collect()
    for sequence in {r.sequence_id for r in packed}:
        end = 0
        for r in sorted((r for r in packed if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 512
    encode = encoder(word_tokenizer())
    total = sum(len(encode.encode(r.text or "")) + 1 for r in odd_documents(spark).collect())
    assert sum(r.length for r in packed) == total
    assert max(r.sequence_id for r in packed) + 1 <= total // 512 + 2
    assert packing.pack(packing.token_pieces(empty_documents(spark), word_tokenizer(), 2, 512), 512).count() == 0


def hits_by_hand(text: str, items: dict[str, str], size: int) -> tuple[int, int, list[str]]:
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower()) for t in [text, *items.values()]]
    hit, found = set(), set()
    for name, item in zip(items, words[1:]):
        k = min(size, len(item))
        windows = {tuple(item[i : i + k]) for i in range(len(item) - k + 1)} if k else set()
        for i in range(len(words[0]) - k + 1 if k else 0):
            if tuple(words[0][i : i + k]) in windows:
                hit |= set(range(i, i + k))
                found.add(name)
    return len(words[0]), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_passages_are_found(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    items = {str(i): prose(i, 25) for i in range(8)} | {"short": "Silent garden!", "empty": ""}
    texts = [prose(50, 40) + " " + " ".join(items["3"].upper().split()[4:19]) + ", " + items["4"], "a silent, garden", "", prose(51, 30), items["5"]]
    docs = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    benchmark = spark.createDataFrame([*items.items(), ("none", None)], "item_id string, text string")
    found = contamination.with_benchmark_hits(docs, benchmark, "hits")
    rows = found.select("doc_id", "hits.n_words", contamination.hit_words(F.col("hits")).alias("n"), "hits.items").collect()
    for r in rows:
        assert (r.n_words, r.n, r["items"]) == hits_by_hand([*texts, ""][r.doc_id], items, 10)


def edited(text: str, place: int) -> str:
    words = text.split()
    return " ".join([*words[:place], "changed", *words[place + 1 :]])


def test_near_duplicates_share_a_group(spark):
    originals = [prose(100 + i, 150) for i in range(20)]
    rows = [(i, t) for i, t in enumerate(originals)]
    rows += [(100 + 30 * j + i, edited(originals[j], 4 * i + 3)) for j in range(3) for i in range(30)]
    rows += [(300, originals[7]), (301, originals[7]), (302, ""), (303, None), (304, "two words"), (None, "Two words!")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    docs = stored(docs.repartition(4), "docs")
    groups = {r.key: r for r in near_duplicate_groups(docs).collect()}
    for j in range(3):
        assert {groups[100 + 30 * j + i].group_id for i in range(30)} == {j}
    assert groups[300].group_id == groups[301].group_id == 7
    assert groups[303].group_id == 302 and groups[302].group_rows == 2
    assert all(groups[i].group_rows == 1 for i in range(8, 20))
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == 22
    assert near_duplicate_groups(empty_documents(spark)).count() == 0


def test_near_copies_are_found_among_texts_of_one_template(spark):
    template, rows = prose(1, 150), []
    for i in range(100):
        text = f"{template} {prose(500 + i, 26)}"
        rows += [(2 * i, text), (2 * i + 1, edited(text, 160))]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), "docs")
    groups = {r.key: (r.group_id, r.group_rows) for r in near_duplicate_groups(docs).collect()}
    assert groups == {i: (i - i % 2, 2) for i in range(200)}


def test_quality_is_learned_from_labelled_texts(spark):
    good = [(i, prose(i, 60).capitalize() + ".", 1) for i in range(80)]
    bad = [(1000 + i, " ".join(w.upper() + "!!" for w in prose(i, 60).split()), 0) for i in range(80)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality.fit_quality(rows.where("doc_id % 4 != 1"), rows)
    scored = rows.select("quality", "doc_id", quality.quality_score(model, F.col("text"), rows).alias("score")).where("doc_id % 4 = 1")
    assert all((r.score >= 0.5) == (r.quality == 1) for r in scored.collect())
    odd = odd_documents(spark)
    assert all(0 <= r.s <= 1 for r in odd.select(quality.quality_score(model, F.col("text"), odd).alias("s")).collect())
    assert quality.fit_quality(rows.limit(0), rows) is None


def test_language_combines_evidence(spark):
    english, german = "the house and the garden of her brother ", "das Haus und der Garten von ihrem Bruder "
    rows = [(i, (english if i % 2 else german) * (1 + i % 3), "en" if i % 2 else "de", f"h{i % 2}.example.org") for i in range(40)]
    rows += [(100, english, "de", None), (101, "", "de", "h1.example.org"), (102, None, None, "h1.example.org"), (103, "жук " * 30, None, None)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "id long, text string, declared string, host string, language string")
    names = ("de", "en")
    model = language.fit_languages(pages, names, F.col("text"), F.col("declared"))
    found = {r.id: r.language for r in language.with_language(pages, model, names, F.col("text"), F.col("host"), F.col("declared")).collect()}
    assert all(found[i] == names[i % 2] for i in range(40))
    assert (found[100], found[102], found[103]) == ("en", "en", language.UNKNOWN)
    urls = spark.createDataFrame([("https://a.example.com/fr/x",), ("http://de.example.com/",), ("http://example.es?q",), (None,)], "u string")
    assert [r[0] for r in urls.select(language.address_language(F.col("u"))).collect()] == ["fr", "de", "es", ""]


def test_licence_notices_are_found_in_whole_texts():
    sizes = licenses._templates(licenses.NOTICES)
    notices = [(name, text) for name, texts in licenses.NOTICES.items() for text in texts]
    texts = [f"{prose(i, 7 * i)} {notice.upper()}. {prose(90 + i, 40)}" for i, (_, notice) in enumerate(notices)]
    found = licenses.find_notices([t.encode() for t in [*texts, "", prose(5, 500)]], sizes)
    assert all(name in {m["license"] for m in matches} for (name, _), matches in zip(notices, found))
    assert found[-2:] == [[], []]


def test_short_licence_notices_are_never_missed():
    sizes = licenses._templates(licenses.NOTICES)
    for name, notice in (("MIT", "Released under the MIT License"), ("MIT", "Licensed under the MIT License"), ("BSD", "Released under the BSD License")):
        texts = [f"{prose(i, 40)} {notice} {prose(1000 + i, 40)}".encode() for i in range(400)]
        assert all([m["license"] for m in found] == [name] for found in licenses.find_notices(texts, sizes))


def test_archives_give_pages_back(spark):
    inner = warc.gzip_member(b"a record within a page").decode("latin-1")
    texts = [f"<p>{prose(i, 80)}</p>" for i in range(60)] + ["same"] * 5 + ["", None, inner]
    pages = spark.createDataFrame([(i, f"http://example.org/{i}\r\nX: y", t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    archives = warc.write_archives(stored(pages.repartition(2), "pages"), new_folder(spark, "warc"))
    found = {r.key: r for r in warc.read_archives(archives, part_bytes=700).collect()}
    last = {t or "": i for i, t in enumerate(texts)}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        data, r = (text or "").encode(), found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert r.refers_to == (None if last[text or ""] == i else last[text or ""])
        assert r.payload == (data if r.record_type == "response" else None)
    assert warc.read_archives(warc.write_archives(pages.limit(0), new_folder(spark, "warc"))).count() == 0


def test_magic_inside_a_payload_is_no_record(spark, tmp_path):
    # Stored without compression, the inner record's first bytes stand in the archive as they are.
    inner = warc.gzip_member(b"x" * 50)
    outer = warc.gzip_member(os.urandom(300))
    data = outer[:100] + inner + outer[100 + len(inner) :]
    (tmp_path / "a").write_bytes(data + warc.gzip_member(b"next"))
    links = warc.member_exits(str(tmp_path / "a"), 0, len(data))
    assert set(links) >= {0}
    frame = spark.createDataFrame([("a", at, to) for at, to in links.items()], "path string, at long, next long")
    starts = spark.createDataFrame([("a", 0)], "path string, at long")
    assert {r.at for r in warc.reachable(starts, frame, 4).collect()} == {0, len(data)}


def test_nearest_vectors_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16)) + 2 * rng.normal(size=(12, 16))[rng.integers(0, 12, 3000)]
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] + [1.0] * 15), (5150, [None] + [1.0] * 15), (5200, [1.0]), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(frame, F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    right = 0
    for q in range(0, 3000, 50):
        cosine = unit @ unit[q]
        cosine[q] = -2
        expected = np.lexsort((np.arange(3000), -np.round(cosine, 12)))[:5].tolist()
        got = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)]
        assert len(got) == 5
        right += len(set(expected) & set(got))
        if q == 100:
            assert got == [101, 102, 103, 104, 105]
    assert right >= 0.9 * 5 * 60 and len(found) == 300
    assert nearest_vectors(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_more_lists_are_read_where_there_are_more(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LIST_SIZE", 30)
    drawn = np.random.default_rng(4).normal(size=(30_000, 64)).astype(np.float32)
    frame = spark.createDataFrame(pa.table({"vec_id": np.arange(30_000), "embedding": list(drawn)}))
    found = {(r.query_id, r.vec_id) for r in nearest_vectors(frame, F.col("vec_id") % 100 == 0).collect()}
    unit = drawn / np.linalg.norm(drawn, axis=1, keepdims=True)
    cosine = unit[::100] @ unit.T
    cosine[np.arange(300), np.arange(0, 30_000, 100)] = -2
    nearest = np.argpartition(-cosine, 5, axis=1)[:, :5]
    assert np.mean([(100 * i, j) in found for i, row in enumerate(nearest.tolist()) for j in row]) >= 0.9


def test_language_model_scores(spark):
    rows = [(i, " ".join(f"{a} {a.upper()}s" for a in prose(i, 50).split())) for i in range(60)] + [(90, None), (91, ""), (92, "never seen")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_language_model(docs.where("doc_id < 50"))
    tokens = {i: (t or "").lower().split() + [None] for i, t in rows}
    counts = Counter(t for i in range(50) for t in tokens[i])
    total = math.log10(sum(counts.values()) + len(counts) + 1)
    scores = {r.key: r for r in score_texts(docs, model).collect()}
    for i, r in scores.items():
        assert (r.n_tokens, r.n_known) == (len(tokens[i]), sum(t in counts for t in tokens[i]))
        assert r.base_score == pytest.approx(sum(math.log10(counts[t] + 1) - total for t in tokens[i]))
    held_out = [scores[i] for i in range(50, 60)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert score_texts(docs, fit_language_model(docs.limit(0))).count() == len(rows)

