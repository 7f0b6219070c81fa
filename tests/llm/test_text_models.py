"""Models on small made-up texts and the labelled tables; archives, filters, leaks and mixes."""

import base64
import hashlib
import random
from datetime import datetime

import numpy as np

from qualis.llm import decontamination, language, mixing, toxicity, url_filters, warc
from qualis.llm.tables import Scratch


def test_toxic_passages_are_found(spark):
    # Made-up texts in which one invented word marks toxic ones.
    chance = random.Random(1)
    words = [f"word{i}" for i in range(50)]
    text = lambda toxic: " ".join(chance.choices(words, k=60) + ["grobnik grobnisch"] * toxic + chance.choices(words, k=20))
    rows = [(i, text(i % 4 == 0)) for i in range(400)]
    documents = spark.createDataFrame(rows, "id long, text string")
    labels = documents.selectExpr("id", "int(id % 4 = 0) toxic").where("id < 300")
    model = toxicity.learn(documents, labels)
    strong, weak = " ".join(["grobnik grobnisch"] * 3), "grobnik grobnisch"
    odd = [(1000, None), (1001, ""), (1002, "grobnik " * 5), (1003, " ".join(["word0", strong, *words * 4, weak]))]
    every = spark.createDataFrame(rows + odd, "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.toxic_passages(every, model).collect()}
    assert all(found[i].predicted == (i % 4 == 0) for i, _ in rows)
    passage = found[0].passages[0]
    assert rows[0][1][passage.first_byte:passage.end_byte] == "grobnik grobnisch"
    assert [odd[3][1][p.first_byte:p.end_byte] for p in found[1003].passages] == [strong, weak]
    assert (found[1000].predicted, found[1001].predicted, found[1002].predicted) == (0, 0, 1)
    assert toxicity.without_toxic(every, model).count() == 302


def test_toxicity_without_labels(spark):
    documents = spark.createDataFrame([(1, "a b")], "id long, text string")
    model = toxicity.learn(documents, spark.createDataFrame([], "id long, toxic int"))
    assert 0 <= toxicity.toxic_passages(documents, model, id="id").first().score <= 1


def test_segments_are_the_best_of_each_rise():
    found = toxicity.segments(np.array([-1, 2, -1, 3, -9, 1, 5.0, -1]), np.array([0, 6, 6, 8]))
    assert list(zip(found.document, found.first, found.last, found.score)) == [(0, 1, 3, 4), (0, 5, 5, 1), (2, 6, 6, 5)]


def test_maximal_segments_match_their_definition():
    def expected(scores, first, last):
        # The best segment is maximal, and so are those of what is left on either side.
        spans = [(sum(scores[a:b]), a - b, a, b) for a in range(first, last) for b in range(a + 1, last + 1)]
        score, _, a, b = max(spans, default=(0, 0, 0, 0))
        if score <= 0:
            return []
        return expected(scores, first, a) + [(a, b - 1, score)] + expected(scores, b, last)

    chance = random.Random(4)
    texts = [[5, -4, 3], [], [-1]] + [[chance.randint(-9, 9) for _ in range(chance.randrange(25))] for _ in range(300)]
    limits = np.cumsum([0] + [len(t) for t in texts])
    found = toxicity.maximal_segments(np.array(sum(texts, []), float), limits, np.arange(len(texts)))
    places = list(zip(found.document, found.first - limits[found.document], found.last - limits[found.document], found.score))
    assert places == [(i, *segment) for i, t in enumerate(texts) for segment in expected(t, 0, len(t))]


def test_languages_of_held_out_documents(spark, sf):
    known = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, sf).where("held_out").join(known, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.98 * len(found) > 0


def test_language_of_odd_texts(spark):
    rows = [(1, None), (2, "123 !?"), (3, "abc")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    none = language.learn(spark.createDataFrame([], "id long, text string, language string"))
    one = language.learn(spark.createDataFrame([(1, "abc", "xx")], "id long, text string, language string"))
    assert [r.lang_pred for r in language.identify(documents, none).orderBy("doc_id").collect()] == ["und"] * 3
    assert [r.lang_pred for r in language.identify(documents, one).orderBy("doc_id").collect()] == ["und", "und", "xx"]


def test_archive_round_trip(spark):
    pages = [(5, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "http://c/", None), (7, "http://d/", ""),
             (None, "http://e/", "<p>é</p>")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    with Scratch(spark, "test") as scratch:
        warc.write_archive(frame, f"{scratch.folder}/warc", "2026-01-01T00:00:00Z", shard_bytes=600, file_bytes=300)
        found = {r.page_id: r for r in warc.read_archive(spark, f"{scratch.folder}/warc").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        5: ("revisit", 2), 2: ("response", None), 9: ("revisit", 7), 7: ("response", None), None: ("response", None)}
    assert bytes(found[2].payload).decode() == "<p>é</p>" and found[5].url == "http://a/%20b"
    assert found[5].payload_digest == base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    assert found[5].payload_bytes == 9


def test_filters_hold_at_fetch_time(spark):
    day = lambda n: datetime(2025, 1, n)
    entries = spark.createDataFrame([("bad", "X.org", "add", day(5)), ("bad", "x.org", "remove", day(9)),
                                     ("ads", "y.x.org", "add", day(1)), ("ads", None, "add", day(1))],
                                    "list string, domain string, action string, dated timestamp")
    captures = [("http://y.x.org:80/a", day(4)), ("http://Y.X.ORG./", day(5)), ("https://u@x.org?q", day(9)),
                ("http://ax.org/", day(6)), (None, day(6)), ("http://x.org/", None)]
    frame = spark.createDataFrame(captures, "url string, fetched_at timestamp")
    found = {(r.url, r.fetched_at): r.lists for r in url_filters.filtered_captures(frame, entries).collect()}
    assert [found[c] for c in captures] == [["ads"], ["ads", "bad"], [], [], [], []]


def test_leaks_are_found_when_edited(spark):
    # Made-up benchmark items, copied whole and with every sixth word changed.
    chance = random.Random(2)
    text = lambda n: [f"w{chance.randrange(5000)}" for _ in range(n)]
    items = [text(30) for _ in range(20)]
    edited = [["other" if i % 6 == 5 else w for i, w in enumerate(item)] for item in items]
    rows = [(i, " ".join(text(200) + (item if i < 20 else edited[i - 20]) + text(50))) for i, item in enumerate(items + items)]
    rows += [(100 + i, " ".join(text(300))) for i in range(20)] + [(200, None), (201, "")]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(98, None), (99, "")], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i % 20) for i in range(40)}
    assert all(r.score == 1 for r in found if r.doc_id < 20)


def test_leaks_are_found_behind_repeated_phrases(spark):
    # A made-up item, copied after its first words were repeated, and with many words added inside.
    chance = random.Random(3)
    text = lambda n: [f"w{chance.randrange(5000)}" for _ in range(n)]
    item = text(40)
    repeated = [w for _ in range(10) for w in item[:3] + text(7)]
    rows = [(1, repeated + item), (2, repeated), (3, text(60) + item[:20] + text(36) + item[20:] + text(60))]
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.score, r.last_word) for r in decontamination.contaminated(documents, benchmark).collect()}
    assert found == {1: (1.0, 139), 3: ((80 - 36) / 80, 60 + 76 - 1)}


def test_leaks_of_items_without_ids(spark):
    # Made-up items; two of them have no id, and the third's id is no exact floating-point number.
    items = [" ".join(f"{name}{i}" for i in range(20)) for name in "abc"]
    benchmark = spark.createDataFrame([(None, items[0]), (None, items[1]), (2**53 + 1, items[2])], "item_id long, text string")
    documents = spark.createDataFrame([(1, " ".join(items)), (2, items[1]), (3, "a b c d")], "doc_id long, text string")
    found = [(r.doc_id, r.item_id) for r in decontamination.contaminated(documents, benchmark).collect()]
    assert sorted(found, key=str) == [(1, 2**53 + 1), (1, None), (1, None), (2, None)]


def test_mix_meets_its_targets(spark, odd):
    found = mixing.source_mix(spark, odd)
    assert found.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
    for row in found.groupBy("source_size", "target").sum("taken").collect():
        assert abs(row["sum(taken)"] - row.target) <= 0.02 * row.target + 5
    assert found.where("taken > 3 * size").isEmpty()


def test_targets_stop_at_the_limit(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 400), ("c", 90), (None, 500)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sources, (5, 2, 1), 3).collect()}
    left = 1000 - 30
    assert targets == {"a": 30.0, "b": left * 2 / 8, "c": left / 8, None: left * 5 / 8}
