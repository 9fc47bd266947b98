"""URL allow and block rules matched by one bit-parallel wildcard automaton.

Every rule is a glob over the canonical URL, host then path. The globs' places
lie side by side in a row of 64-bit words, one bit each. A character advances
all places at once with a shift and a mask (Shift-And); places behind a ``*``
also keep their bit. Arrays hold the words of many URLs, so a step costs a few
vector operations whatever the number of rules in a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import ascii_lower, text_buffers, text_slices


class UrlRule(NamedTuple):
    """``pattern`` is ``host/path``: it fits the host and its subdomains where the path starts with the rule's.

    Either part may hold ``*``, for any run of characters (without ``/`` in the host).
    """

    pattern: str
    verdict: str


# Rules that name a site; the longest that fits decides.
SITE_RULES = (
    UrlRule("net/", "block"),
    UrlRule("example.net/en/", "allow"),
    UrlRule("example.com/de/", "block"),
    UrlRule("org/fr/", "allow"),
)

# Wildcard rules for URLs that no site rule fits: link farms, advertising and account pages.
WILDCARD_RULES = (
    UrlRule("spam-*/", "block"),
    UrlRule("*casino*/", "block"),
    UrlRule("ads.*/", "block"),
    UrlRule("*/*/ads/", "block"),
    UrlRule("*/login", "block"),
    UrlRule("*/cart", "block"),
)


class Automaton:
    """Shift-And masks of a list of rules.

    The first place of a rule may keep its bit over any characters of the
    host, which lets the rule start at a subdomain; it passes on only at the
    start or after a dot.
    """

    def __init__(self, rules: tuple[UrlRule, ...]):
        places = []  # one for each literal character: (character, a star before it, is it in the host, first of its rule)
        self.last = []
        for rule in rules:
            star, in_host, first = False, True, True
            for c in rule.pattern.encode():
                if c == ord("*"):
                    star = True
                    continue
                places.append((c, star, in_host, first))
                in_host, star, first = in_host and c != ord("/"), False, False
            self.last.append(len(places) - 1)
        self.words = max(1, -(-len(places) // 64))
        self.accept = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.begin = np.zeros(self.words, np.uint64)
        self.begin_any = np.zeros(self.words, np.uint64)
        for n, (c, star, in_host, first) in enumerate(places):
            word, bit = n // 64, np.uint64(1) << np.uint64(n % 64)
            self.accept[c, word] |= bit
            if first:
                (self.begin_any if star else self.begin)[word] |= bit
            elif star:
                self.stay[:, word] |= bit
                if in_host:
                    self.stay[ord("/"), word] &= ~bit

    def matches(self, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each URL and rule, whether the rule fits; a rule that has fitted a prefix stays fitted."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts, sorted_lengths = offsets[:-1][order], -lengths[order]
        waiting = np.zeros((len(lengths), self.words), np.uint64)  # places that the next character may fill
        done = np.zeros((len(lengths), self.words), np.uint64)
        in_host = np.ones(len(lengths), bool)
        label = np.ones(len(lengths), bool)  # the next character starts a host label
        top = np.uint64(63)
        for step in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(sorted_lengths, -step))  # URLs longer than step come first
            c = text[starts[:live] + step]
            ready = waiting[:live] | np.where((in_host[:live] & label[:live])[:, None], self.begin, np.uint64(0))
            ready |= np.where(in_host[:live, None], self.begin_any, np.uint64(0))
            filled = ready & self.accept[c]
            done[:live] |= filled
            moved = filled << np.uint64(1)
            moved[:, 1:] |= filled[:, :-1] >> top
            waiting[:live] = (moved & ~(self.begin | self.begin_any)) | (waiting[:live] & self.stay[c])
            in_host[:live] &= c != ord("/")
            label[:live] = c == ord(".")
        out = np.zeros((len(lengths), len(self.last)), bool)
        for n, last in enumerate(self.last):
            out[order, n] = (done[:, last // 64] >> np.uint64(last % 64)) & np.uint64(1)
        return out


def longest(rules: tuple[UrlRule, ...], fits: np.ndarray) -> np.ndarray:
    """The index of the longest rule that fits each URL, the earlier at a tie, or -1."""
    order = sorted(range(len(rules)), key=lambda n: (-len(rules[n].pattern), n))
    first = fits[:, order].argmax(axis=1)
    return np.where(fits.any(axis=1), np.array(order)[first], -1)


def filter_urls(
    pages: DataFrame,
    site_rules: tuple[UrlRule, ...] = SITE_RULES,
    wildcard_rules: tuple[UrlRule, ...] = WILDCARD_RULES,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: ``host``, ``path``, the site ``rule`` that decided or null, ``verdict``, the ``wildcard`` rule or null.

    The canonical URL is the host, lower-cased, and the path, without scheme,
    query and fragment. A URL that is null or has no ``://`` has neither and is
    allowed. Without a fitting site rule, the longest fitting wildcard rule
    decides; without one too, the page is allowed. Repeated rows each get a
    result; other columns are ignored.
    """
    rules = tuple(site_rules) + tuple(wildcard_rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(rules)
        names = pa.array([r.pattern for r in rules], pa.string())
        verdicts = np.array([r.verdict for r in rules] + ["allow"], object)
        for batch in batches:
            for part in text_slices(batch, "canonical"):
                fits = automaton.matches(*text_buffers(part.column("canonical")))
                site = longest(site_rules, fits[:, : len(site_rules)]) if site_rules else np.full(len(fits), -1)
                wild = longest(wildcard_rules, fits[:, len(site_rules) :]) if wildcard_rules else np.full(len(fits), -1)
                wild = np.where((wild >= 0) & (site < 0), wild + len(site_rules), -1)
                by = np.where(site >= 0, site, wild)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(2), names.take(pa.array(site, mask=site < 0)),
                     pa.array(verdicts[by], pa.string()), names.take(pa.array(wild, mask=wild < 0))],
                    names=[id_col, "host", "path", "rule", "verdict", "wildcard"],
                )

    url = F.coalesce(F.col(url_col), F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = ascii_lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)
    rows = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    id_type = pages.schema[id_col].dataType.simpleString()
    return rows.withColumn("canonical", F.concat("host", "path")).mapInArrow(
        judge, f"`{id_col}` {id_type}, host string, path string, rule string, verdict string, wildcard string"
    )
