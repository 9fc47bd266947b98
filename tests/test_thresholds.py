import json
from collections import Counter

from cardwatch.plans import messages, scoring
from cardwatch.sources.tables import read_table


def test_sweep_is_monotonic_and_agrees_with_the_default_threshold(spark, odd):
    rows = scoring.model_threshold_sweep(spark, odd).orderBy("cutoff").collect()
    assert [r.cutoff for r in rows] == list(scoring.CUTOFFS)
    assert len({(r.tp + r.fn, r.fp + r.tn) for r in rows}) == 1
    assert all(a.tp >= b.tp and a.fp >= b.fp for a, b in zip(rows, rows[1:]))
    half = scoring.model_alert_quality(spark, odd).first()
    assert [(r.tp, r.fp, r.fn, r.tn) for r in rows if r.cutoff == 0.5] == [(half.tp, half.fp, half.fn, half.tn)]


def test_alert_resends_match_a_counter(spark, odd):
    def kind(body):
        try:
            found = json.loads(body.decode())
        except ValueError:
            return "unreadable"
        return ("model" if found.get("is_fraud") is True else "rule") if isinstance(found, dict) else "unreadable"

    counts = Counter(bytes(r.value) for r in read_table(spark, odd, "alert_messages").collect())
    got = {bytes(r.value): (r.kind, r.copies) for r in messages.alert_resends(spark, odd).collect()}
    assert got == {v: (kind(v), n) for v, n in counts.items() if n > 1}
