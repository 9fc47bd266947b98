import math
from collections import defaultdict

from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.plans import streams
from cardwatch.sources.tables import read_table
from tests import pyjson


def same_key(values):
    return tuple("NaN" if v is not None and math.isnan(v) else v for v in values)


def test_cases_match_python_and_grow_after_a_restart(spark, odd, scratch):
    alerts = read_table(spark, odd, "alert_messages")
    want = defaultdict(list)
    for r in alerts.collect():
        found = pyjson.parse(r.value)
        if found is not None:
            fields = same_key(pyjson.number(found, f) for f in S.TRANSACTION_FIELDS)
            want[fields].append((found.get("is_fraud") is True, r.timestamp))

    def cases():
        return streams.alert_cases(spark, f"{scratch}/topic", f"{scratch}/work").collect()

    half = F.pmod(F.col("offset"), F.lit(2))
    for part in (0, 1):
        alerts.where(half == part).write.mode("append").parquet(f"{scratch}/topic/alert_messages.parquet")
        got = cases()
    assert len(got) == len(want)
    for rows in (got, cases()):  # a further run finds nothing new
        for r in rows:
            found = want[same_key(r[f] for f in S.TRANSACTION_FIELDS)]
            times = [t for _, t in found]
            assert (r.rule_alerts, r.model_alerts) == (sum(not m for m, _ in found), sum(m for m, _ in found))
            assert (r.first_ts, r.last_ts) == (min(times), max(times))
