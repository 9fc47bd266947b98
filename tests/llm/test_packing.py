from collections import Counter

from cardwatch.llm.bpe import encode_documents
from cardwatch.llm.packing import Bins, pack_documents
from tests.llm.rows import corpus, documents


def test_every_token_is_packed_once_without_conflicts(spark):
    texts = corpus() + ["same text here"] * 20
    docs = documents(spark, texts)
    tokens = {r.doc_id: r.token_ids for r in encode_documents(docs, with_ids=True).collect()}
    sequences = pack_documents(docs, capacity=100).collect()
    pieces = Counter()
    for s in sequences:
        assert s.n_tokens == sum(s.lengths) <= 100
        assert max(Counter(i % 3 for i in s.doc_ids).values()) <= 4
        keys = [(texts[i] or "").lower() for i in s.doc_ids]
        assert len(set(keys)) == len(keys)
        assert s.token_ids == [
            t for i, first, length in zip(s.doc_ids, s.first_tokens, s.lengths) for t in tokens[i][first : first + length]
        ]
        for i, first, length in zip(s.doc_ids, s.first_tokens, s.lengths):
            pieces.update((i, k) for k in range(first, first + length))
    assert pieces == Counter((i, k) for i, t in tokens.items() for k in range(len(t)))
    assert len({s.sequence_id for s in sequences}) == len(sequences)


def test_the_tightest_compatible_bin_is_found():
    bins = Bins(10, 1)
    assert [bins.place(*x) for x in [(7, "a", 1), (8, "b", 2)]] == [0, 1]
    assert bins.place(2, "c", 3) == 1  # room 2 fits exactly
    assert bins.place(2, "a", 4) == 2  # bin 0 has the source already
    assert bins.place(3, "d", 1) == 2  # bin 0 fits exactly but has the cluster
    assert bins.place(3, "e", 5) == 0


def test_nulls_and_empty_tables(spark):
    docs = documents(spark, ["a b", None, "c"]).selectExpr("nullif(doc_id, 0) doc_id", "text", "CAST(NULL AS string) source", "1 AS length")
    assert sorted(i or -1 for s in pack_documents(docs).collect() for i in s.doc_ids) == [-1, 2]
    assert pack_documents(docs.where("false")).count() == 0


def test_a_long_text_without_white_space_is_cut(spark):
    sequences = pack_documents(documents(spark, ["x1" * 500]), capacity=100).collect()
    assert len(sequences) > 1 and max(s.n_tokens for s in sequences) == 100
