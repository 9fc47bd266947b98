"""All credentials here are made up for the tests."""

import hashlib
import random
import re

from cardwatch.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.rows import corpus, documents

KINDS = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
SHARED = "ghp_" + "Exam9leExam9leExam9leExam9leExam9le"
OWN = "sk_live_" + "Zq81Zq81Zq81Zq81Zq81Zq81"


def base(text):
    found = []
    for order, (kind, (pattern, group, shortest)) in enumerate(KINDS.items()):
        found += [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for m in pattern.finditer(text or "")
            if len(m[group]) >= shortest
        ]
    return [x[2] for x in sorted(found)]


def texts():
    rng = random.Random(9)
    pieces = ["password", "Token", "API_KEY", "apikey", ":", "=", " ", '"', "'", "abc", "hunter2x", "AKIA", "ABCDEFGH12345678",
              "deadbeef0123", "0123456789abcdef", "é😀", "\n", "secret: token", ": abcdef12"]
    made = ["".join(rng.choices(pieces, k=rng.randrange(1, 40))) for _ in range(300)]
    return corpus(n=10) + made + [f"😀 use {SHARED} here"] * 3 + [f"é {OWN}"]


def test_base_spans_match_python(spark):
    given = texts()
    for r in scan_secrets(documents(spark, given)).collect():
        want = base(given[r.doc_id])
        counts = [sum(x.startswith(k) for x in want) for k in KINDS]
        assert [r.n_assign, r.n_access, r.n_hex] == counts, given[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert set(want) <= set(r.spans.split(",") if r.spans else [])


def scanned(spark, rows):
    docs = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "doc_id long, text string, source string, lang string")
    return scan_secrets(docs).orderBy("doc_id").collect()


def test_service_keys_are_reported_however_many_owners_hold_them(spark):
    rows = scanned(spark, [(f"use {SHARED}", f"src{n}", "en") for n in range(12)])
    assert {r.spans for r in rows} == {f"owned:4:{4 + len(SHARED)}"}
    assert {(r.n_live, r.n_copied) for r in rows} == {(0, 1)}


def test_only_tokens_of_many_owners_are_examples(spark):
    quoted, example, spread = (c + "9aB7" * 9 for c in "xyz")
    rows = scanned(
        spark,
        [(quoted, f"src{n}", "en") for n in range(2)]
        + [(example, f"src{n}", "en") for n in range(12)]
        + [(spread, "src0", f"l{n}") for n in range(12)],
    )
    assert [r.spans for r in rows] == ["owned:0:37"] * 2 + [""] * 12 + ["owned:0:37"] * 12


def test_redaction_removes_spans_and_nothing_else(spark):
    given = ["a token=abcdef123 b", "nothing", None, f"x {OWN} y password: 0123456789abcdef0123456789abcdef"]
    docs = documents(spark, given)
    got = [r.text for r in redact_secrets(docs).orderBy("doc_id").collect()]
    assert got == ["a [secret] b", "nothing", None, "x [secret] y [secret]"]
    assert redact_secrets(docs).columns == docs.columns
    assert scan_secrets(docs.where("false")).count() == redact_secrets(docs.where("false")).count() == 0


def test_repeated_rows_and_rows_without_id_are_redacted(spark):
    text = "a token=abcdef123 b token=ghijkl456 c"
    docs = documents(spark, [text] * 4).selectExpr("IF(doc_id < 2, 7, NULL) AS doc_id", "text", "source")
    assert [r.text for r in redact_secrets(docs).collect()] == ["a [secret] b [secret] c"] * 4


def test_no_python_in_the_plan(spark):
    plan = scan_secrets(documents(spark, ["a"]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_mixed_tokens_count_wherever_their_digit_lies(spark):
    # The tokens are made up for the test.
    late, never = "abcdefghij" * 8 + "7Q", "abcdefghij" * 8 + "Q"
    found = scan_secrets(documents(spark, [f"x {late} y", f"x {never} y"])).orderBy("doc_id").collect()
    assert [r.spans for r in found] == [f"owned:2:{2 + len(late)}", ""]
