import random
import re
from collections import Counter, defaultdict

import pytest

from cardwatch.llm.collocations import collocations
from tests.llm.rows import DOCUMENTS


def expected(rows, longest, least, top, percent):
    """Brute force: count every phrase, score every cut, drop absorbed ones, rank."""
    count, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            ws = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(ws)
            for i in range(len(ws)):
                for j in range(i + 1, min(len(ws), i + longest) + 1):
                    count[lang][tuple(ws[i:j])] += 1
    out = []
    for lang, f in count.items():
        frequent = {p for p, a in f.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p in frequent:
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], f[p])
        found = []
        for p in frequent:
            a, n = f[p], words[lang]
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * inside[p] < percent * a:
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]], n))
        out += [(lang, r, x[2].decode(), -x[1], x[3], x[4], x[5], -x[0]) for r, x in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up(seed, n_docs):
    rng = random.Random(seed)
    words = ["the", "of", "The", "Über", "a\x00b", "rare", "stone", "blue", "gate", "x1", "x2", "x3", "x4"] + [f"w{i}" for i in range(30)]
    fixed = ["rare stone gate", "the big old gate of stone", "x1 x2 x3 x4", "of the x1 x2", "blue  blue\tblue"]
    rows = []
    for i in range(n_docs):
        text = ""
        for _ in range(rng.randrange(60)):
            text += rng.choice(fixed) if rng.random() < 0.25 else words[min(int(rng.expovariate(0.12)), len(words) - 1)]
            text += rng.choice([" ", " ", " ", " ", "\t", "  ", ", ", ".\n", "\r", "!"])
        rows.append((rng.choice(["en", "de", None]), text))
    return rows + [("en", None), (None, ""), ("en", " \t\n"), ("fr", "one"), ("en", "rare stone " * 300), rows[0], rows[0]]


@pytest.mark.parametrize("longest, least, top, percent", [(5, 3, 12, 100), (5, 3, 40, 60), (3, 3, 2000, 100)])
def test_equals_brute_force(spark, longest, least, top, percent):
    rows = made_up(longest * top, 150)
    docs = spark.createDataFrame([(i, t, lang, "s", 0) for i, (lang, t) in enumerate(rows)], DOCUMENTS)
    got = collocations(docs, longest, least, top, percent).collect()
    assert sorted(tuple(r) for r in got) == expected(rows, longest, least, top, percent)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], DOCUMENTS)).collect() == []
    assert collocations(spark.createDataFrame([(None, None, None, None, None)], DOCUMENTS)).collect() == []
