"""Tests for reports, audits and jobs against hand-calculated results on a small archive.

All data is synthetic. Ann moves to tier B, Bob is removed and returns with a null tier, Cat is only renamed, Dan
switches to Cat's email address and is then removed, and Eve first appears in the last load, duplicated and with no
email address. All runs fall on Mondays.
"""

from datetime import date, datetime, timedelta
from hashlib import md5

import pytest

from coldtrail.catalog import QUERIES
from coldtrail.plans.marts import FUNNEL_MEASURES
from tests.scenario import (
    CAMPAIGNS,
    Inputs,
    build_archive_tables,
    make_listing,
    make_status,
)
from tests.support import to_multiset, write_archive

R1 = datetime(2026, 9, 7)
R2 = datetime(2026, 9, 14, 7, 15)
R3 = datetime(2026, 9, 28)
ANN, BOB, CAT, DAN, EVE = (
    f"demo-{name}" for name in ("ann", "bob", "cat", "dan", "eve")
)


def sep(day):
    """Return the given day of September 2026. Out-of-range days roll over, so -1 is 30 August."""
    return date(2026, 8, 31) + timedelta(days=day)


def email_for(name):
    return f"{name}@example.com"


def make_log_lines(*entries):
    return [f"{sep(day)} {label} {email_for(name)}" for day, label, name in entries]


def key(*parts):
    return md5("|".join(map(str, parts)).encode()).hexdigest()


def make_event_id(day, label, name):
    return key(sep(day), label, email_for(name))


RETAINED_SENDS = [
    *[(1, "pitch", "ann"), (7, "pitch", "bob")],
    *[
        (8, "pitch-c", "cat"),
        (10, "research", "old"),
        (12, "pitch-c-t2", "cat"),
        (14, "pitch-c", "ann"),
    ],
    *[(20, "pitch-c-t2", "ann"), (21, "pitch-c-t2", "bob"), (23, "pitch-c-t2", "side")],
]
WITHDRAWN = (2, "reply", "stranger")
TOO_LATE = (-2, "reply", "ghost")
EARLY_REPLIES = [
    (1, "auto-ack", "ann"),
    (8, "reply", "ann"),
    (12, "reply", "cat"),
    (13, "close", "old"),
]
LATER_REPLIES = [
    (16, "reply", "ann"),
    (22, "reply", "bob"),
    (-1, "reply", "ann"),
    (24, "reply", "side"),
]
FUTURE_REPLY = (30, "close", "stranger")


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    ann = make_listing("ann", categories=["Stock", "Stock", "Mail", None])
    bob = make_listing("bob", categories=[])
    cat = make_listing("cat", rating="n/a")
    eve = make_listing("eve", contact_email="", rating=" ")
    queued = make_status("cat", status="queued")
    load1 = Inputs(
        [ann, bob, cat, make_listing("dan")],
        [make_status("ann", status="unsent"), queued],
        make_log_lines(*RETAINED_SENDS[:2]),
        make_log_lines(EARLY_REPLIES[0], WITHDRAWN),
    )
    load2 = Inputs(
        [
            ann | {"tier": "B"},
            cat,
            make_listing("dan", contact_email=" CAT@example.com"),
        ],
        [
            make_status("ann"),
            queued,
            make_status("old", slug=ANN),
            make_status("gone", slug=CAT),
        ],
        load1.sends
        + make_log_lines(
            *RETAINED_SENDS[2:6], (9, "pitch", "dan"), (11, "research", "gone")
        ),
        make_log_lines(*EARLY_REPLIES),
    )
    invalid_lines = [
        *make_log_lines((22, "pitch", "ghost"), (22, "promo", "ann")),
        "2026-09-22 pitch",
        "# a note",
        "undated",
    ]
    load3 = Inputs(
        [
            ann | {"tier": "B"},
            bob | {"tier": None},
            cat | {"name": "Kat", "reviews": "11"},
            eve,
            eve,
        ],
        [
            make_status("ann"),
            queued,
            make_status("old", slug=DAN, status=None),
            make_status("ghost"),
            make_status("side", slug=EVE),
        ]
        + [make_status("idle", status="queued"), make_status("idle", priority="2")],
        load2.sends
        + make_log_lines(*RETAINED_SENDS[6:])
        + ["2026-09-08 pitch-c CAT@example.com bounced", *invalid_lines],
        make_log_lines(
            *EARLY_REPLIES, *EARLY_REPLIES, *LATER_REPLIES, TOO_LATE, FUTURE_REPLY
        ),
    )
    tables = build_archive_tables({R1: load1, R2: load2, R3: load3}) | {
        "campaigns": [*CAMPAIGNS, ("unsent", *[None] * 6)]
    }
    return write_archive(tmp_path_factory.mktemp("worked"), **tables)


def key_checksums(relation, keys):
    return relation, len(keys), len(keys), sum(int(value[:7], 16) for value in keys)


INITIAL_LEAD_COUNTS = [
    ("A", "unsent", 1, 1),
    ("A", "none", 2, 2),
    ("A", "queued", 1, 1),
]
VERSIONS = [
    (ANN, R1),
    (ANN, R2),
    (BOB, R1),
    (BOB, R3),
    (CAT, R1),
    (DAN, R1),
    (DAN, R2),
    (EVE, R3),
]
SCREENING_ATTRIBUTES = {
    "tier": "A",
    "email_confidence": "HIGH",
    "verify_result": "ok",
    "declares_protected_customer_data": "yes",
}


def test_daily_activity_includes_unattributed_replies_and_inactive_days(spark, archive):
    daily_rows = (
        QUERIES["daily_activity"](spark, archive)
        .select("date_day", *FUNNEL_MEASURES)
        .collect()
    )
    measures_by_date = {row[0]: row[1:] for row in daily_rows}
    assert len(measures_by_date) == 579
    assert [measures_by_date[sep(day)] for day in (-2, 1, 2, 8)] == [
        (0, 0, 0, 0, 0, 1, 0),
        (1, 1, 1, 0, 1, 0, 1),
        (0, 0, 0, 0, 0, 0, 0),
        (1, 1, 1, 1, 0, 1, 0),
    ]


def test_cast_losses_distinguish_blank_from_unparseable_and_count_duplicates(
    spark, archive
):
    latest_rows = [
        row[1:]
        for row in QUERIES["lenient_cast_losses"](spark, archive).collect()
        if row.loaded_at == R3
    ]
    lossless = [("launched", 5, 0, 0, None), ("reviews", 5, 0, 0, None)]
    assert to_multiset(latest_rows) == to_multiset(
        [("rating", 2, 2, 1, "n/a"), ("verify_date", 0, 5, 0, None), *lossless]
    )


def test_dashboard_adds_new_weeks_and_restates_rates(spark, archive):
    changes = {
        row[1:3]: row[3:]
        for row in QUERIES["publish_dashboard_files"](spark, archive).collect()
    }
    assert len(changes) == 5 * 3 + 4 * 4
    assert changes["2026-09-21", "emails_sent"] == (None, 2.0)
    assert changes["2026-09-07", "delivered"] == (4.0, 3.0)
    assert changes["pitch-c", "reply_rate"] == (0.5, 2.0)
