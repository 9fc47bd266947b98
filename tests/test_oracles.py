"""Each query against the SQL that states its expected result, run in DuckDB over the same tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from cardwatch.plans import history, lake, messages, scoring

TABLES = ["txn_history", "txn_messages", "alert_messages", "lake_archive", "scaler_stats", "forest_nodes"]

CASES = {
    "amount_rule_batch": (history.amount_rule_batch, history.AMOUNTS_ABOVE_THRESHOLD_SQL),
    "label_cast_double": (history.label_cast_double, history.LABEL_AS_DOUBLE_SQL),
    "feature_label_split": (history.feature_label_split, history.FEATURES_AND_LABEL_SQL),
    "history_class_balance": (history.history_class_balance, history.CLASS_SHARES_SQL),
    "rule_alert_quality": (history.rule_alert_quality, history.RULE_CONFUSION_SQL),
    "sample_class_counts": (history.sample_class_counts, history.SAMPLE_QUOTAS_SQL),
    "feature_summary_stats": (history.feature_summary_stats, history.FEATURE_STATISTICS_SQL),
    "lake_hour_range_read": (lake.lake_hour_range_read, lake.HOURS_IN_RANGE_SQL),
    "lake_dedup": (lake.lake_dedup, lake.DISTINCT_TRANSACTIONS_SQL),
    "lake_retrain_snapshot": (lake.lake_retrain_snapshot, lake.RETRAINABLE_ROWS_SQL),
    "lake_class_balance": (lake.lake_class_balance, lake.HOURLY_CLASS_SHARES_SQL),
    "lake_rule_alerts": (lake.lake_rule_alerts, lake.LAKE_AMOUNTS_ABOVE_THRESHOLD_SQL),
    "late_messages": (messages.late_messages, messages.OUT_OF_ORDER_MESSAGES_SQL),
    "message_resends": (messages.message_resends, messages.RESENT_BODIES_SQL),
    "frozen_forest_scores": (scoring.frozen_forest_scores, scoring.FOREST_SCORES_SQL),
    "rule_threshold_sweep": (history.rule_threshold_sweep, history.RULE_THRESHOLD_SWEEP_SQL),
}


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(norm(v) for v in row) for row in cur.fetchall()]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_expected_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    query, sql = CASES[name]
    df = query(spark, folder)
    names, want = duck(folder, sql)
    got = [tuple(norm(v) for v in row) for row in df.select(*names).collect()]
    assert Counter(got) == Counter(want)
