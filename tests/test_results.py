"""Test reconciliation of published results against their source events."""

from tests.support import events, create_df, collect_sorted
from windrow import schemas
from windrow.operators.results import reconcile
from windrow.operators.windows import TUMBLING


def test_reconcile_assigns_each_verdict(spark):
    event_rows = [
        ("same", 0, 1),
        ("short", 0, 1),
        ("short", 1, 2),
        ("revised", 0, 5),
        ("lost", 0, 1),
        ("open", 10_000, 1),
    ]
    published_totals = [
        ("same", 1.0),
        ("short", 1.0),
        ("revised", 4.0),
        ("revised", 5.0),
        ("stranger", 1.0),
    ]
    results_df = create_df(
        spark,
        [
            ("out", 0, offset, 0, "Tumbling", key, 0, 10_000_000, total)
            for offset, (key, total) in enumerate(published_totals)
        ],
        f"{schemas.POSITION}, {schemas.WINDOW_RESULT}",
    )
    assert dict(
        collect_sorted(
            reconcile(results_df, events(spark, event_rows), TUMBLING).select(
                "user_id", "verdict"
            )
        )
    ) == {
        "same": "agree",
        "revised": "agree",
        "short": "differ",
        "lost": "missing",
        "open": "pending",
        "stranger": "unexpected",
    }
