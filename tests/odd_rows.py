"""Synthetic edge-case rows to add to a sample archive. Many are intentionally malformed."""

import random
from datetime import date, datetime, timedelta

# A run with fractional seconds, a run at 00:00 on a Monday, and a log load that matches no run.
FRACTIONAL_RUN = datetime(2026, 9, 9, 7, 15, 0, 120000)
MONDAY_RUN = datetime(2026, 10, 19)
BETWEEN_RUNS = datetime(2026, 12, 1, 12)

SLUGS = [
    None,
    "",
    " ",
    "odd",
    "Odd",
    "odd ",
    "ödd",
    "\U0001f600",
    "～",
    'a,"b"',
    "two\nlines",
    "#1",
    "NULL",
]
ADDRESSES = [
    "a@odd.test",
    "A@ODD.TEST",
    "É@odd.test",
    "é@odd.test",
    "no-at-sign",
    "@odd.test",
    "x@",
    "a@b@odd.test",
]
TEXTS = [
    None,
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "line\nbreak",
    "cr\r\nlf",
    "x" * 9000,
]

LISTING_VALUES = {
    "slug": SLUGS,
    "name": [None, "same"],
    "rating": [
        None,
        None,
        None,
        None,
        "+4.50",
        "-1",
        "4.",
        ".5",
        "1e3",
        "NaN",
        "4.6\n",
        "\t4",
        "0.00001",
    ],
    "reviews": [
        None,
        None,
        None,
        None,
        "-2147483648",
        "2147483648",
        "+007",
        "4.0",
        "1_000",
        "٣",
    ],
    "launched": [
        None,
        None,
        None,
        "MARCH 05, 2021",
        " may 1, 0999 ",
        "Mar 5, 2021",
        "February 29, 2023",
    ],
    "pcd": [None, "true", "False", "no"],
    "categories": [
        None,
        [],
        [None],
        [None, "a"],
        ["a", None],
        ["a", "a"],
        ["a"],
        [""],
        ["A", " a"],
    ],
    "ai": [None, "yes", "YES"],
    "tier": [None, "", "A", "A", "NULL"],
    "contact_email": [None, " ", " A@odd.test ", *ADDRESSES],
    "email_confidence": [None, " HIGH", "HIGH", "HIGH sure", "MED\tx"],
    "email_source": TEXTS,
    "verify_date": [
        None,
        "2026",
        "2026-9-1",
        "2026-02-29",
        " 2024-02-29 ",
        "2026-09-01T00",
        "0000-01-01",
    ],
}
STATUS_VALUES = {
    "email": [None, "", "  ", " a@odd.test", *ADDRESSES],
    "priority": [None, "", " ", "1", "+1", "-5", " 02 ", "1.0", "2147483648", "1\n"],
    "status": [None, "", "sent", "queued", " sent", "none"],
    "slug": ["never-listed", *SLUGS],
    "app": TEXTS,
    "source": TEXTS,
}
MALFORMED_LINES = [
    None,
    "",
    "  ",
    "\t",
    "#",
    " # indented",
    "2026-09-01",
    "2026-09-01 reply",
    "2026-09-01  reply a@odd.test",
    "2026-09-01 reply  a@odd.test",
    "2026-09-01 opener  a@odd.test",
    "2026-09-01\treply a@odd.test",
    "2026-9-1 reply a@odd.test",
    "2026-02-30 reply a@odd.test",
    "1500-01-01 opener x@",
    "1969-12-31 reply x@",
    '"2026-09-01" reply, a@odd.test',
]


def add_edge_case_rows(tables: dict[str, list], seed: int = 0) -> dict[str, list]:
    """Return the tables plus random combinations of the values above. Low cardinality causes collisions on every key."""
    rng = random.Random(seed)
    run_times = sorted({row["loaded_at"] for row in tables["listings"]})
    message_types = [row["message_type"] for row in tables["message_types"][:5]] + [
        "orphan",
        "Opener",
    ]

    def make_records(values_by_column, load_times):
        return [
            {"loaded_at": loaded_at}
            | {
                column: rng.choice(choices)
                for column, choices in values_by_column.items()
            }
            for loaded_at in load_times
            for _ in range(25)
        ]

    def make_log_line(loaded_at, labels):
        day = max(
            loaded_at.date() - timedelta(days=rng.randrange(-1, 60)), date(2026, 5, 28)
        )
        remark = rng.choice(
            [
                "",
                "",
                " bounced",
                " Bounced",
                " <1@odd.test>",
                " <0@odd.test> x",
                "  bounced",
            ]
        )
        return f"{day} {rng.choice(labels)} {rng.choice(ADDRESSES)}{remark}"

    def make_log_rows(labels, load_times):
        return [
            (loaded_at, text)
            for loaded_at in load_times
            for text in MALFORMED_LINES
            + [make_log_line(loaded_at, labels) for _ in range(40)]
        ]

    edge_case_rows = {
        "listings": make_records(
            LISTING_VALUES, [*run_times, FRACTIONAL_RUN, MONDAY_RUN]
        ),
        "address_status": make_records(STATUS_VALUES, [*run_times, FRACTIONAL_RUN]),
        "send_log": make_log_rows(message_types, [*run_times, BETWEEN_RUNS]),
        "reply_log": make_log_rows(
            ["reply", "reply", "Reply", "close"],
            [*run_times, FRACTIONAL_RUN, BETWEEN_RUNS],
        ),
        "campaigns": [
            ("", "", " padded ", 'a\\"b\r\n', None, None, ""),
            ("#bare", *[None] * 6),
        ],
        "message_types": [("orphan", "no-such-campaign", 1), ("", "", 1)],
    }
    return {name: rows + edge_case_rows[name] for name, rows in tables.items()}
