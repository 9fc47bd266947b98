"""Secret scan with corpus-wide ownership frequency.

Patterns find candidate secrets in every text. A candidate that many owners
publish is an example from a manual; one that few owners have is likely a live
credential, quoted or copied at most. Candidates are compared by hash over the
whole corpus, by the number of distinct owners that hold them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwatch.llm.common import ROW, numbered, saved


class SecretPattern(NamedTuple):
    """Matches count if the characters of ``value`` (a group) are at least ``shortest``."""

    kind: str
    pattern: str
    value: int
    shortest: int


PATTERNS = (
    SecretPattern(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretPattern("hex", r"[0-9a-f]{24,}", 0, 24),
)

SERVICE_KEY = r"(?:gh[pousr]_|sk_live_|xox[abp]-|AIza)[A-Za-z0-9_-]{16,}"

# Keys of common services, told by their prefix, and long mixed tokens; the tokens are no secrets where many owners have them.
OWNED = SecretPattern(
    "owned",
    SERVICE_KEY + r"|(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/]*+[0-9])(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])"
    r"[A-Za-z0-9+/]{32,}",
    0,
    20,
)

# A value that more owners hold is an example. Quotes and copies take a live key to a few owners.
MOST_OWNERS = 9


def _found(text: Column, p: SecretPattern) -> Column:
    """All matches of a pattern with the length of the text before each, or null where there is none.

    Splitting at the matches gives the text between them, so positions follow
    from lengths.
    """
    matches = F.regexp_extract_all(text, F.lit(p.pattern), F.lit(0))
    return F.transform(
        F.array(matches),
        lambda m: F.when(
            F.size(m) > 0,
            F.zip_with(
                m,
                F.slice(F.split(text, p.pattern, -1), F.lit(1), F.size(m)),
                lambda match, gap: F.struct(match.alias("match"), F.length(gap).alias("gap")),
            ),
        ),
    )[0]


def candidates(docs: DataFrame, id_col: str, text_col: str, owner: Column) -> DataFrame:
    """A row for each candidate: ``id, owner, order, at, end, service, value_hash``; positions in characters.

    ``service`` tells whether it has the prefix of a known service.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    patterns = (*PATTERNS, OWNED)
    kinds = F.array(
        *(F.struct(F.lit(k).alias("order"), _found(text, p).alias("found")) for k, p in enumerate(patterns))
    )
    rows = (
        docs.select(F.col(id_col).alias("id"), owner.alias("owner"), F.explode(kinds).alias("k"))
        .select("id", "owner", "k.order", F.posexplode("k.found").alias("n", "x"))
        .select("id", "owner", "order", "n", "x.match", "x.gap", F.length("x.match").alias("size"))
    )
    before = Window.partitionBy("id", "order").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    value = F.col("match")
    for k, p in enumerate(patterns):
        if p.value:
            value = F.when(F.col("order") == k, F.regexp_extract("match", p.pattern, p.value)).otherwise(value)
    shortest = F.element_at(F.array(*(F.lit(p.shortest) for p in patterns)), F.col("order") + 1)
    ends = rows.withColumns({"end": F.sum(F.col("gap") + F.col("size")).over(before), "value": value})
    return ends.where(F.length("value") >= shortest).select(
        "id", "owner", "order", (F.col("end") - F.col("size")).alias("at"), "end",
        F.col("match").rlike(f"^{SERVICE_KEY}").alias("service"),
        F.unhex(F.sha2(F.col("value").cast("binary"), 256)).alias("value_hash"),
    )


def _spans(condition: Column) -> Column:
    """``kind:start:end`` of the candidates that meet a condition, by start and then kind."""
    kinds = F.array(*(F.lit(p.kind) for p in (*PATTERNS, OWNED)))
    found = F.sort_array(F.collect_list(F.when(condition, F.struct("at", "order", "end"))))
    return F.array_join(
        F.transform(found, lambda x: F.concat_ws(":", F.element_at(kinds, x["order"] + 1), x["at"], x["end"])), ","
    )


def scan_secrets(
    docs: DataFrame,
    most_owners: int = MOST_OWNERS,
    owner: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: counts by kind, ``base_sha256`` and ``spans``, then ``n_live`` and ``n_copied``.

    ``spans`` lists every match of ``PATTERNS``, every key with the prefix of a
    known service, and those other tokens of ``OWNED`` that at most
    ``most_owners`` owners hold. ``n_live`` counts its spans whose value is
    that rare, ``n_copied`` the widely copied ones. Owners default to
    ``source``; a null one counts as one more. A null text is empty. Each row
    has a result of its own, also where ids repeat or are missing.
    """
    return _scan(numbered(docs, "secret_rows"), most_owners, owner, id_col, text_col).drop(ROW)


def _scan(
    rows: DataFrame,
    most_owners: int = MOST_OWNERS,
    owner: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``scan_secrets`` over numbered rows, with their numbers."""
    owner = F.col("source") if owner is None else owner
    found = saved(candidates(rows, ROW, text_col, owner), "secret_candidates")
    # At most one row for each owner of a value, however often it is copied.
    held = found.select("value_hash", F.coalesce(F.col("owner").cast("string"), F.lit("")).alias("owner")).distinct()
    frequency = held.groupBy("value_hash").agg(F.count(F.lit(1)).alias("owners"))
    rare = frequency.where(F.col("owners") <= most_owners).select("value_hash", F.lit(True).alias("rare"))
    judged = found.join(rare, "value_hash", "left").withColumn("rare", F.coalesce("rare", F.lit(False)))
    base = F.col("order") < len(PATTERNS)
    listed = base | F.col("service") | F.col("rare")
    per_doc = judged.groupBy("id").agg(
        *(F.count_if(F.col("order") == k).alias(f"n_{p.kind}") for k, p in enumerate(PATTERNS)),
        _spans(base).alias("base"),
        _spans(listed).alias("spans"),
        F.count_if(F.col("rare")).alias("n_live"),
        F.count_if((base | F.col("service")) & ~F.col("rare")).alias("n_copied"),
    )
    counts = [f"n_{p.kind}" for p in PATTERNS]
    number = lambda c: F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
    ids = rows.select(F.col(ROW).alias("id"), F.col(id_col).alias("doc"))
    return ids.join(per_doc, "id", "left").select(
        F.col("id").alias(ROW),
        F.col("doc").alias(id_col),
        *map(number, counts),
        F.sha2(F.coalesce("base", F.lit("")).cast("binary"), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
        *map(number, ["n_live", "n_copied"]),
    )


REPLACEMENT = "[secret]"


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with every span that ``scan_secrets`` lists replaced by ``REPLACEMENT``; all rows and columns stay.

    Overlapping spans are replaced together. A text without spans, null
    included, is unchanged.
    """
    rows = numbered(docs, "secret_rows")
    scanned = _scan(rows, id_col=id_col, text_col=text_col, **options).where(F.col("spans") != "")
    spans = F.transform(
        F.split("spans", ","), lambda s: F.transform(F.slice(F.split(s, ":"), 2, 2), lambda x: x.cast("int"))
    )
    found = scanned.select(ROW, spans.alias("__spans"))

    def cut(acc: Column, span: Column) -> Column:
        start, end = span[0], span[1]
        gap = F.substring(F.col(text_col), acc["at"] + 1, F.greatest(start - acc["at"], F.lit(0)))
        piece = F.when(start >= acc["at"], F.concat(gap, F.lit(REPLACEMENT))).otherwise(F.lit(""))
        return F.struct(F.greatest(acc["at"], end).alias("at"), F.concat(acc["text"], piece).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    whole = F.aggregate(
        "__spans",
        start,
        cut,
        lambda acc: F.concat(acc["text"], F.substring(F.col(text_col), acc["at"] + 1, F.length(F.col(text_col)))),
    )
    joined = rows.join(found, ROW, "left")
    return joined.withColumn(text_col, F.when(F.col("__spans").isNull(), F.col(text_col)).otherwise(whole)).select(docs.columns)
