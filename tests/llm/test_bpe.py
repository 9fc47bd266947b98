import hashlib
import os
import random
from itertools import pairwise

import numpy as np
import pytest
import regex
import tiktoken

from cardwatch.llm import bpe
from tests.llm.rows import corpus, documents


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE), "rb") as f:
        return f.read()


def test_ids_equal_the_public_library_and_decode_to_the_text(spark, ranks):
    rng = random.Random(5)
    texts = corpus() + ["".join(rng.choices("abc dé'sll\n1㍿\u0000😀", k=200)) for _ in range(100)] + ["a" * 3000]
    table = bpe.RankTable(ranks).rank_of
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    want = {}
    for n, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        packed = np.array(ids, "<u4").tobytes()
        want[n] = (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest(), ids)
    got = {r[0]: tuple(r)[1:] for r in bpe.encode_documents(documents(spark, texts), with_ids=True).collect()}
    assert got == want
    assert bpe.encode_documents(documents(spark, texts).where("false")).count() == 0


def test_both_splitters_agree_on_every_character():
    """Texts with characters beyond two bytes are split by another engine than the rest."""
    pairs = "".join(chr(c) + " a'"[c % 3] + chr(c) * (c % 4) for c in [*range(0xD800), *range(0xE000, 0x10000)])
    split = bpe.splitter(bpe.SPLIT_PATTERN)
    for text in (pairs, pairs + "\U0001f600", "\x1c\x1d a\x85 \u200b\u3000 b  ", ""):
        assert split(text) == regex.findall(bpe.SPLIT_PATTERN, text)


def test_texts_are_cut_one_by_one():
    """Neighbours in a batch don't change how a text is cut."""
    rng = random.Random(7)
    texts = ["", "it's ", " 'tis", "a'", "s", "'", "ll", "x  ", " y", "'l", "l", "'re's'", ""]
    texts += ["".join(rng.choices("  \t\n''srtvelmd1.é\u00a0😀", k=rng.randrange(12))) for _ in range(20_000)]
    for some in (texts, [t for t in texts if t.isascii()], [""], []):
        pieces, before = bpe.cutter(bpe.SPLIT_PATTERN)(some)
        found = [p.decode() for p in pieces.to_pylist()]
        assert [found[a:b] for a, b in pairwise(before.tolist())] == [regex.findall(bpe.SPLIT_PATTERN, t) for t in some]
