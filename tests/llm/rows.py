"""Small made-up corpora for the tests, odd rows included."""

import random

from pyspark.sql import types as T

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

VOCABULARY = "the of and river stone Über naïve blue 12 x, end. — 😀 green tree house la de und".split()


def prose(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(VOCABULARY) + rng.choice([" ", " ", " ", " ", "\n", "\t", "  "]) for _ in range(n))


def corpus(seed: int = 1, n: int = 60) -> list[str | None]:
    """Texts with copies, near copies, shared passages, and null, empty, blank and long ones."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randrange(1, 200)) for _ in range(n)]
    passage = prose(rng, 120)
    texts += [prose(rng, 40) + passage + prose(rng, 30) for _ in range(6)]
    texts += [texts[0], texts[0].upper(), texts[1], texts[1] + " more", passage, passage + passage]
    return texts + [None, "", " \n\t ", "one", "two words", "a " * 3000, prose(rng, 4000)]


def documents(spark, texts, **more):
    rows = [(n, t, "en", f"src{n % 3}", None if t is None else len(t)) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)
