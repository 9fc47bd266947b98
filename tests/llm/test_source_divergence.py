import random
import re
from collections import Counter, defaultdict

from cardwatch.llm import source_divergence
from tests.llm.rows import DOCUMENTS, prose


def expected(rows, least_docs, top):
    """Brute force: all counts in memory, all sources against each other over every kept term."""
    count, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = (x or "" for x in (text, lang, source))
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        count[lang, source].update(found)
        docs[lang].update(set(found))
        sources[lang].add(source)
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(c):
            size = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // size for t in kept}

        q = shares(sum((count[lang, s] for s in names), Counter()))
        p = {s: shares(count[lang, s]) for s in names}
        for s in names:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in names if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if count[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def made_up(spark, seed, n):
    rng = random.Random(seed)
    rows = [(prose(rng, rng.randrange(40)) + rng.choice(["", " zebra", " ZEBRA1zebra", " ñu"]), rng.choice(["en", "de", None]), rng.choice("aabcdé")) for _ in range(n)]
    rows += [(None, "en", "empty"), ("", "fr", "only"), ("12 34", None, None), ("zebra " * 500, "en", "a"), ("", "xx", "one"), ("", "xx", "two")]
    rows += rows[:3]
    return rows, spark.createDataFrame([(i, t, lang, s, 0) for i, (t, lang, s) in enumerate(rows)], DOCUMENTS)


def got(df):
    return sorted(tuple(r) for r in df.collect())


def test_equals_brute_force(spark, monkeypatch):
    rows, docs = made_up(spark, 5, 200)
    assert got(source_divergence.source_divergence(docs, 10, 50)) == expected(rows, 10, 50)
    # Small blocks, shards and parts, so that all of them are cut.
    for name, value in {"BLOCK_TERMS": 40, "SHARD_BYTES": 3000, "PIECE_BYTES": 50, "PART_TERMS": 7, "PART_SOURCES": 2, "CELLS": 20}.items():
        monkeypatch.setattr(source_divergence, name, value)
    assert got(source_divergence.source_divergence(docs, 3, 4)) == expected(rows, 3, 4)


def test_no_rows(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], DOCUMENTS)).collect() == []
