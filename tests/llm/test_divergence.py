"""Source divergence against a count of every term, on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from qualis.llm import divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "lang string, source string, text string, rank int"


def _rows():
    """Made-up documents with accents, capitals, digits, NULLs, repeated rows and a source without terms."""
    chance = random.Random(3)
    words = [a + b for a in ("ka", "Lo", "mé", "NE") for b in ("ta", "so", "vi", "ж", "日本")]
    rows = [(chance.choice(["en", "de"]), f"s{chance.randrange(4)}",
             " 1,".join(chance.choices(words, weights=range(1, 21), k=chance.randrange(40))), 7) for _ in range(80)]
    return [*rows, rows[0], rows[0], (None, None, None, None), ("en", None, "kata kata lo", 1),
            ("en", "quiet", "12 34", 1), ("de", "s1", "kata " * 3000, 1)]


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def _expected(rows, least, top):
    counts, held = {}, {}
    for lang, source, text, _ in rows:
        terms = Counter(TERM.findall(_lower(text or "")))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        held.setdefault(lang or "", Counter()).update(terms.keys())
    found = set()
    for lang, sources in counts.items():
        kept = [t for t, n in held[lang].items() if n >= least]
        rates = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
        whole, own = rates(sum(sources.values(), Counter())), {s: rates(c) for s, c in sources.items()}
        for source in sources:
            pair = [(-sum(abs(own[source][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != source]
            term = [(whole[t] - own[source][t], t.encode()) for t in kept if sources[source][t] and own[source][t] > whole[t]]
            for part, items in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
                found |= {(lang, source, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(items)}
    return found


@pytest.mark.parametrize("tile_sources, bucket_terms", [(128, 4096), (2, 3)])
def test_matches_a_count_of_every_term(spark, monkeypatch, tile_sources, bucket_terms):
    monkeypatch.setattr(divergence, "TILE_SOURCES", tile_sources)
    monkeypatch.setattr(divergence, "BUCKET_TERMS", bucket_terms)
    rows = _rows()
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), least_documents=5, top_terms=4).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == _expected(rows, 5, 4)


def test_no_rows_and_no_kept_terms(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([("en", "a", "one", 1), ("en", "b", "two", 1)], SCHEMA)
    assert {tuple(r) for r in divergence.source_divergence(rows).collect()} == {
        ("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}


def test_counts_beyond_64_bits(spark):
    from pyspark.sql import functions as F
    count, total = 10**14, 3 * 10**14
    row = spark.range(1).select(divergence.rate(F.lit(count), F.lit(total), F.lit(7)).alias("p")).first()
    assert row.p == 1 + 10**9 * (count + 5) // (total + 35)
