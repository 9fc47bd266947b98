import hashlib
import random
import re

from cardwatch.llm import positional_index
from cardwatch.llm.positional_index import contamination
from tests.llm.rows import corpus, documents, prose


def words_of(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def expected(texts, items, window, play):
    """Try every phrase at every place of every document."""
    phrases = set()
    for item, text in items:
        ws = words_of(text)
        m = min(window, len(ws))
        phrases |= {(str(item) if item is not None else "", tuple(ws[i : i + m])) for i in range(len(ws) - m + 1) if m}
    out = []
    for n, text in enumerate(texts):
        ws, hit, found, near = words_of(text), set(), set(), set()
        places = {}
        for i, w in enumerate(ws):
            places.setdefault(w, set()).add(i)
        for item, p in phrases:
            for s in range(-play, len(ws) + play):
                if tuple(ws[s : s + len(p)]) == p and s >= 0:
                    hit |= set(range(s, s + len(p)))
                    found.add(item)
                if all(any(s + j + d in places.get(w, ()) for d in range(-play, play + 1)) for j, w in enumerate(p)):
                    near.add(item)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((n, len(ws), len(hit), len(found), digest, bool(hit), sorted(found), sorted(near)))
    return out


def planted(seed):
    """Made-up documents and test items, some of which stand in documents, whole, in part or with a word put in."""
    rng = random.Random(seed)
    texts = corpus(seed, 20)[:-1]
    items = [(i, prose(rng, rng.choice([1, 2, 4, 9, 10, 11, 30]))) for i in range(25)]
    items += [(None, "stone, RIVER green"), (7, "house tree"), (30, None), (31, " . "), items[3], (32, prose(rng, 300))]
    for _, text in items[:12]:
        ws = text.split()
        texts.append(prose(rng, 5) + text.upper() + prose(rng, 5))
        texts.append(" ".join(ws[:5] + ["inserted"] + ws[5:]))
        texts.append(" ".join(ws[2:14]))
    return texts, items


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_equals_brute_force(spark, monkeypatch):
    texts, items = planted(3)
    docs = documents(spark, texts).coalesce(2)
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert rows(contamination(docs, bench, 10, 2)) == expected(texts, items, 10, 2)
    # Small shards and blocks, and no play.
    for name, value in {"SHARD_BYTES": 3000, "BLOCK_WORDS": 200, "STARTS_AT_ONCE": 50}.items():
        monkeypatch.setattr(positional_index, name, value)
    assert rows(contamination(docs, bench, 4, 0)) == expected(texts, items, 4, 0)


def test_empty_tables(spark):
    docs, bench = documents(spark, ["one two", None]), spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert contamination(docs.limit(0), bench).collect() == []
    assert [r.contaminated for r in contamination(docs, bench.limit(0)).collect()] == [False, False]
    assert [r.n_hit for r in contamination(docs.union(docs), bench).orderBy("doc_id").collect()] == [2, 2, 0, 0]
