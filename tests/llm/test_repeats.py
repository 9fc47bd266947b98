import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from cardwatch.llm import fm_index, repeats, run_length_index
from cardwatch.llm.tokens import byte_tokens
from tests.llm.rows import corpus, documents


def plain(texts, split, join, length):
    """Brute force: count every window, drop what the repeated ones cover."""
    docs = [split(t or "") for t in texts]
    windows = Counter(tuple(d[i : i + length]) for d in docs for i in range(len(d) - length + 1))
    out = {}
    for n, d in enumerate(docs):
        gone = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - length + 1):
            if windows[tuple(d[i : i + length])] > 1:
                gone[i + 1 : i + length + 1] = True
        kept = join([x for x, g in zip(d, gone[1:]) if not g])
        out[n] = (len(d), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest())
    return out


def words(text):
    return text.encode().split()


def texts(seed):
    rng = random.Random(seed)
    found = corpus(seed, 25)
    base = [t for t in found if t and len(t) > 300][:8]
    for t in base:  # copies with an edit, and passages moved into other texts
        at = rng.randrange(len(t))
        found.append(t[:at] + "EDIT " + t[at:])
        found.append(rng.choice(base)[:100] + t[at // 2 :])
    return found


@pytest.mark.parametrize("crowd", [2_000_000, 1])
def test_repeated_passages_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "MOST_ANCHOR_BYTES", crowd)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 5000)
    monkeypatch.setattr(repeats, "INDEX_BYTES", 2000)
    given = texts(4)
    for length in (35, 12):
        got = fm_index.remove_repeated_passages(documents(spark, given), length).collect()
        want = plain(given, words, b" ".join, length)
        assert {r.doc_id: (r.n_words, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want


@pytest.mark.parametrize("crowd", [2_000_000, 1])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "MOST_ANCHOR_BYTES", crowd)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 5000)
    monkeypatch.setattr(repeats, "INDEX_BYTES", 2000)
    given = [t[:3000] if t else t for t in texts(5)]
    for length in (400, 90):
        got = run_length_index.remove_repeated_bytes(documents(spark, given), length).collect()
        want = plain(given, str.encode, bytes, length)
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want


def segments_of(rng, n, alphabet):
    parts = [bytes(rng.choices(alphabet, k=rng.randrange(1, 60))) for _ in range(n)]
    parts += [parts[0], parts[1] + parts[2], parts[2] + parts[0] + parts[0]]
    raw = np.frombuffer(b"".join(parts), np.uint8)
    return parts, raw, np.concatenate([[0], np.cumsum([len(p) for p in parts])])


@pytest.mark.parametrize("search", [fm_index.repeated_windows, run_length_index.repeated_windows])
def test_indexes_find_every_repeated_window(search):
    rng = random.Random(6)
    for alphabet in (b"ab", b"abcdefgh\0\xff", b"a"):
        for length in (1, 2, 5, 17):
            parts, raw, bounds = segments_of(rng, 30, alphabet)
            windows = Counter(p[i : i + length] for p in parts for i in range(len(p) - length + 1))
            want = [i + length <= len(p) and windows[p[i : i + length]] > 1 for p in parts for i in range(len(p))]
            assert search(byte_tokens(raw, bounds), length).tolist() == want


def test_empty_table_and_kept_text(spark):
    docs = documents(spark, ["a b c", None])
    kept = fm_index.remove_repeated_passages(docs, with_text=True).orderBy("doc_id").collect()
    assert [r.kept_text for r in kept] == ["a b c", ""]
    assert fm_index.remove_repeated_passages(docs.where("false")).count() == 0
    assert run_length_index.remove_repeated_bytes(docs.where("false")).count() == 0
    without_id = docs.selectExpr("CAST(NULL AS long) AS doc_id", "text")
    assert run_length_index.remove_repeated_bytes(without_id).count() == 2


def test_rows_without_id_are_compared(spark):
    passage = " ".join(f"w{n}" for n in range(40))
    docs = documents(spark, [passage + " x", "y " + passage, "z"]).selectExpr("nullif(doc_id, 0) AS doc_id", "text")
    rows = fm_index.remove_repeated_passages(docs, with_text=True).collect()
    assert sorted(r.kept_text for r in rows) == ["x", "y", "z"]


@pytest.mark.parametrize("crowd", [2_000_000, 3000])
def test_long_texts_of_one_character_or_word(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "MOST_ANCHOR_BYTES", crowd)
    monkeypatch.setattr(repeats, "WINDOW_ROWS", 100)
    given = ["a" * 5000, "b" + "a" * 4321 + "c", "ab" * 1500, "x y " * 700, "x " * 900 + "z", "d" * 401, "e" * 400]
    got = run_length_index.remove_repeated_bytes(documents(spark, given)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == plain(given, str.encode, bytes, 400)
    got = fm_index.remove_repeated_passages(documents(spark, given)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == plain(given, words, b" ".join, 35)


def test_one_repeated_character_makes_equal_segments():
    raw = np.full(1_000_000, 97, np.uint8)
    tokens = byte_tokens(raw, np.array([0, len(raw)]))
    _, first, size, anchor, _ = repeats.segments(tokens, 400, 32)
    assert len(set(anchor.tolist())) == 1
    assert set(size[:-1].tolist()) == {799}
    assert (first[-1] + size[-1], size[-1] >= 400) == (1_000_000, True)
