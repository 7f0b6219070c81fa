"""Exact, near, line and substring duplicates against brute force on small made-up texts."""

import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from qualis.llm import exact_dedup, line_dedup, near_dedup, substring_dedup
from qualis.llm.tables import Scratch, components
from qualis.llm.text import range_hashes, text_blocks
from tests.compare import assert_same

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru") for b in ("ta", "so", "vi", "pe", "du")]
SCHEMA = "doc_id long, text string, note string"


def _texts():
    """Made-up texts: a chain of edited copies, exact copies, blanks, NULLs and a repeated id."""
    chance = random.Random(5)
    base = chance.choices(WORDS, k=120)
    texts = []
    for i in range(25):
        base = list(base)
        base[chance.randrange(120)] = f"new{i}"
        texts.append(" ".join(base))
    texts += [texts[3], "Ka  LO", "ka lo", "", " \t\n", None, "same " * 300, "one"]
    rows = [(100 - i, t, "x") for i, t in enumerate(texts)]
    return [*rows, rows[0], (rows[0][0], "another text of that id", None)]


def _set(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _least(links, ids):
    least = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_near_duplicates_match_all_pairs(spark):
    rows = _texts()
    sets = [(i, _set(t, 5)) for i, t, _ in rows]
    links = [(a, b) for a, x in sets for b, y in sets if x and 100 * len(x & y) >= 80 * len(x | y)]
    least = _least(links, [i for i, _ in sets])
    found = near_dedup.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == sorted((i, len(s), least[i], least[i] == i) for i, s in sets)


def test_near_duplicates_without_rows_or_ids(spark):
    assert near_dedup.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    row = near_dedup.similar_documents(spark.createDataFrame([(None, "a b c", "")], SCHEMA)).first()
    assert (row.component_id, row.kept) == (None, True)


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 40).selectExpr("id u", "id + 1 v").union(spark.createDataFrame([(90, 80)], "u long, v long"))
    with Scratch(spark, "test") as scratch:
        found = dict(map(tuple, components(scratch, edges).collect()))
    assert found == {i: 1 for i in range(1, 41)} | {80: 80, 90: 80}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_exact_copies_match_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    assert_same(exact_dedup.document_copies(spark, folder), folder, exact_dedup.DOCUMENT_COPIES_SQL)


def test_one_row_of_each_text_stays(spark):
    rows = _texts()
    kept = exact_dedup.without_copies(spark.createDataFrame(rows, SCHEMA))
    content = lambda t: "".join((t or "").split())
    assert Counter(content(r.text) for r in kept.collect()) == Counter({content(t) for _, t, _ in rows})
    assert kept.columns == ["doc_id", "text", "note"]


def test_repeated_strings_match_counts():
    chance = random.Random(3)
    for _ in range(200):
        parts = [bytes(chance.choices(b"ab c", k=chance.randint(0, 60))) for _ in range(5)]
        copies, size = np.array([chance.choice([1, 1, 2]) for _ in parts]), chance.randint(2, 9)
        counts = Counter(p[i:i + size] for p, n in zip(parts, copies) for i in range(len(p) - size + 1) for _ in range(n))
        expected = [[i for i in range(len(p) - size + 1) if counts[p[i:i + size]] > 1] for p in parts]
        assert [x.tolist() for x in substring_dedup.repeated_strings(parts, copies, size)] == expected


def test_few_strings_are_held_while_suffixes_are_sorted(monkeypatch):
    monkeypatch.setattr(substring_dedup, "SORT_STRINGS", 1000)
    pick = random.Random(3)
    for raw in (bytes(pick.choices(b"ab ", k=40_000)), b"ab" * 20_000):
        tracemalloc.start()
        found = substring_dedup.sorted_suffixes(raw, np.ones(len(raw), bool), 2000)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        strings = [raw[i:i + 2000] for i in found]
        assert sorted(found) == list(range(len(raw))) and strings == sorted(strings)
        assert peak < 10 << 20


def test_removal_of_repeated_strings(spark):
    rows, size = _texts() + [(1, "é" * 150, ""), (2, "xyz" * 90, "")], 80
    data = [(i, (t or "").encode()) for i, t, _ in rows]
    counts = Counter(b[p:p + size] for _, b in data for p in range(len(b) - size + 1))
    expected = []
    for i, b in data:
        gone = [False] * len(b)
        for p in range(len(b) - size + 1):
            if counts[b[p:p + size]] > 1:
                gone[p:p + size] = [True] * size
        expected.append((i, bytes(c for c, g in zip(b, gone) if not g)))
    with Scratch(spark, "test") as scratch:
        found = substring_dedup.without_repeats(scratch, spark.createDataFrame(rows, SCHEMA), size).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == sorted(expected)


def test_stretches_of_a_frequent_key_do_not_meet_themselves(spark, monkeypatch):
    # One run of 20 bytes with a very small hash stands in every text, so its stretches fill several
    # blocks, each small enough to be sorted with others.
    monkeypatch.setattr(substring_dedup, "STRETCHES_PER_BLOCK", 8)
    chance = random.Random(8)
    noise = lambda n: "".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    many = np.frombuffer(noise(1 << 18).encode(), np.uint8)
    starts = np.arange(len(many) - 20)
    least = int(range_hashes(many, starts, starts + 20).argmin())
    common = many[least:least + 20].tobytes().decode()
    rows = [(i, noise(60) + common + noise(60), "") for i in range(200)]
    rows.append((500, "A" * 50 + rows[3][1][30:120], ""))
    with Scratch(spark, "test") as scratch:
        found = substring_dedup.without_repeats(scratch, spark.createDataFrame(rows, SCHEMA), 80).collect()
    assert {r.doc_id: r.n_removed for r in found if r.n_removed} == {3: 90, 500: 90}


def test_one_line_of_each_group_stays(spark):
    rows = [(1, "The quick brown fox jumps over the lazy dog tonight\nalone here", ""),
            (2, "the quick brown fox jumps over the lazy dog tonight.\n\nanother line", ""),
            (3, "x\n  alone here \nx", ""), (4, None, ""), (5, "", "")]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_lines, r.dropped) for r in found} == {
        1: (2, []), 2: (3, [0]), 3: (3, [1, 2]), 5: (1, [])}


def test_similar_lines_equal_brute_force(spark):
    # Made-up lines: copies with one changed word, short ones, repeated rows, and rows without an id or text.
    chance = random.Random(3)
    vocabulary = ["".join(chance.choices("abcdefghijklmnopqrstuvwxyzéß", k=chance.randint(2, 9))) for _ in range(300)]
    lines = [chance.choices(vocabulary, k=chance.randint(12, 40)) for _ in range(60)]
    for line in lines[:30]:
        changed = list(line)
        changed[chance.randrange(len(changed))] = "changed"
        lines.append(changed)
    texts = [" ".join(line) for line in lines] + ["ok", "OK ", "", "日本語の文章は空白なしで書かれています"] * 2
    chance.shuffle(texts)
    rows = [(i, "\n".join(texts[i * 7:i * 7 + 7]), "") for i in range(14)]
    placed = [(line.strip(" ").lower(), i, n) for i, text, _ in rows for n, line in enumerate(text.split("\n"))]
    placed = [place for place in placed if place[0]]
    sets = [{line[i:i + 5] for i in range(len(line) - 4)} or {line} for line, _, _ in placed]
    group = list(range(len(placed)))
    for b in range(len(placed)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    expected = {placed[i][1:] for i, g in enumerate(group) if g != i}
    odd = [*rows, rows[0], (None, "a line without an id of its document", ""), (99, None, "")]
    found = line_dedup.repeated_lines(spark.createDataFrame(odd, SCHEMA)).collect()
    dropped = {(r.doc_id, n) for r in found for n in r.dropped}
    assert len(found) == 15 and dropped <= expected
    assert len(dropped) >= 0.9 * len(expected)


@pytest.mark.parametrize("texts", [["ab"], ["ab", "", "a sentence, a sentence", "日本", "héllo wörld", "abcde", "x"]])
def test_character_shingles_of_short_and_other_texts(texts):
    block, = text_blocks([pa.record_batch({"text": texts})])
    expected = [len({t[i:i + 5] for i in range(max(1, len(t) - 4))} - {""}) for t in texts]
    assert [len(s) for s in line_dedup.character_shingles(block)] == expected


def test_all_lines_of_a_band_are_compared(spark, monkeypatch):
    # Made-up lines: three pairs of near copies, all in one band, so two pairs are unlike the band's first line.
    monkeypatch.setattr(line_dedup, "with_bands", lambda lines: lines.withColumn("bands", F.array(F.lit(7).cast("long"))))
    chance = random.Random(2)
    lines = [" ".join(chance.choices(WORDS, k=9) + chance.choices("abcdefghijklmnop", k=9)) for _ in range(3)]
    rows = [(i, line, "") for i, line in enumerate(lines + [line + " é" for line in lines])]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.dropped for r in found} == {0: [], 1: [], 2: [], 3: [0], 4: [0], 5: [0]}


def test_no_lines_in_an_empty_table(spark):
    assert line_dedup.repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
