import re

import numpy as np
import xxhash

from cardwatch.llm import simhash
from cardwatch.llm.components import components
from tests.llm.rows import corpus, documents


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if (x ^ y).bit_count() <= radius and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprints_and_components_match_all_pairs(spark):
    texts = corpus(n=40)
    prints = [plain_fingerprint(t) for t in texts]
    want = {n: (f"{p:016x}", c) for n, (p, c) in enumerate(zip(prints, plain_components(prints, 2)))}
    got = {r[0]: tuple(r)[1:] for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert got == want
    kept = simhash.drop_near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id for r in kept} == {c for _, c in want.values()}


def test_links_connect_all_close_fingerprints_even_in_cut_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", 16)
    rng = np.random.default_rng(1)
    prints = {int(x) for x in rng.integers(0, 2**63, 60)}
    for x in list(prints)[:20]:
        for _ in range(6):
            for b in rng.integers(0, 63, 2):
                x ^= 1 << int(b)
            prints.add(x)
    prints = sorted(prints)
    rows = spark.createDataFrame([(x,) for x in prints], "print long")
    found = {r.node: r.component for r in components(simhash.near_links(rows)).collect()}
    want = plain_components(prints, 2)
    assert {x: found.get(x, x) for x in prints} == {x: prints[c] for x, c in zip(prints, want)}


def test_distances_over_a_few_blocks():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**64, 70, np.uint64)
    other = np.concatenate([base ^ np.uint64(5), base ^ np.uint64(7), base[:3]])
    for radius in (0, 1, 2, 3, 4):
        got = {(int(a), int(b)) for x, y in simhash.close_pairs(base, other, radius) for a, b in zip(x, y)}
        assert got == {
            (a, b) for a in range(70) for b in range(len(other)) if int(base[a] ^ other[b]).bit_count() <= radius
        }


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    assert {r.component for r in components(edges).collect()} == {0}


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, ["a"]).where("false")).count() == 0


def test_one_of_the_repeated_rows_stays_with_or_without_id(spark):
    texts = ["one two three four"] * 2 + ["five six seven eight"] * 2
    docs = documents(spark, texts).selectExpr("IF(doc_id < 2, 7, NULL) AS doc_id", "text")
    assert sorted(r.text for r in simhash.drop_near_duplicates(docs).collect()) == sorted(set(texts))
