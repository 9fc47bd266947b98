import re
from collections import Counter

from cardwatch.llm.quality_rules import quality_rules
from tests.llm.rows import corpus, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def base_measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_measures_match_a_plain_count(spark):
    texts = corpus() + ["same line here\n" * 30, "#1 <b>* $5 % & | x\n\n \n#1", "a b c d e f g h " * 2 + "z " * 40]
    got = {r[0]: tuple(r)[1:7] for r in quality_rules(documents(spark, texts)).collect()}
    assert got == {n: base_measures(t) for n, t in enumerate(texts)}


def test_the_plan_is_one_projection(spark):
    plan = quality_rules(documents(spark, ["a"]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_plain_prose_is_kept_and_symbol_noise_is_not(spark):
    prose = " ".join(f"the river{n} runs to house{n * 7} and" for n in range(20))
    noise = " ".join(f"### $$ {n} %%% &&" for n in range(40))
    assert [r.kept for r in quality_rules(documents(spark, [prose, noise])).orderBy("doc_id").collect()] == [True, False]
