"""A small synthetic campaign that passes every check: five leads, six emails, one bounce, two inbound messages."""

import csv
import json
from dataclasses import dataclass, field
from datetime import date, datetime
from pathlib import Path

from coldtrail.sources import schemas

FIRST_RUN = datetime(2026, 9, 13, 7, 15)
NAMES = ("alpha", "beta", "gamma", "delta", "epsilon")

CAMPAIGNS = [
    (
        "pitch-b",
        "First pitch",
        "b",
        "book a call",
        1,
        date(2026, 8, 13),
        "Short, and to the point.",
    ),
    ("research", "Questions", None, 'answer "yes" or "no"', 1, date(2026, 8, 16), None),
    (
        "pitch-c",
        "Second pitch",
        "c",
        "pass it on",
        2,
        date(2026, 9, 1),
        "Has a follow-up.",
    ),
]
MESSAGE_TYPES = [
    ("pitch", "pitch-b", 1),
    ("research", "research", 1),
    ("pitch-c", "pitch-c", 1),
    ("pitch-c-t2", "pitch-c", 2),
]
SENDS = [
    "# made up for the tests",
    "2026-09-01 pitch alpha@example.com <1@example.com>",
    "2026-09-01 pitch beta@example.com bounced",
    "2026-09-02 research gamma@example.com",
    "2026-09-03 pitch-c delta@example.com",
    "2026-09-08 pitch-c-t2 delta@example.com",
    "2026-09-08 research epsilon@example.com",
]
AUTO_ACK = "2026-09-02 auto-ack alpha@example.com"
HUMAN_REPLY = "2026-09-10 reply delta@example.com"


def make_listing(name: str, **overrides) -> dict:
    return {
        "slug": f"demo-{name}",
        "name": name.title(),
        "rating": "4.5",
        "reviews": "10",
        "launched": "January 15, 2025",
        "pcd": "yes",
        "categories": ["Stock"],
        "ai": "yes",
        "tier": "A",
        "contact_email": f"{name}@example.com",
        "email_confidence": "HIGH (made up)",
        "verify_result": "ok",
    } | overrides


def make_status(name: str, **overrides) -> dict:
    return {
        "email": f"{name}@example.com",
        "priority": "1",
        "status": "sent",
        "slug": f"demo-{name}",
    } | overrides


@dataclass
class Inputs:
    """The contents of one day's input files."""

    listings: list = field(
        default_factory=lambda: [make_listing(name) for name in NAMES]
    )
    statuses: list = field(
        default_factory=lambda: [make_status(name) for name in NAMES]
    )
    sends: list = field(default_factory=SENDS.copy)
    replies: list = field(default_factory=lambda: [AUTO_ACK, HUMAN_REPLY])

    def write(self, folder: Path) -> str:
        """Write the input files without Spark, mimicking scraped and hand-edited sources."""
        folder.mkdir(exist_ok=True)
        (folder / "listings.json").write_text(json.dumps(self.listings, indent=2))
        (folder / "send_log.txt").write_text("\n".join(self.sends))
        (folder / "reply_log.txt").write_text("\n".join(self.replies))
        header = schemas.ADDRESS_STATUS.names
        for name, rows in {
            "address_status": [
                header,
                *([row.get(column) for column in header] for row in self.statuses),
            ],
            "campaigns": [schemas.CAMPAIGNS.names, *CAMPAIGNS],
            "message_types": [schemas.MESSAGE_TYPES.names, *MESSAGE_TYPES],
        }.items():
            with open(folder / f"{name}.csv", "w", newline="") as file:
                csv.writer(file).writerows(rows)
        return str(folder)


def build_archive_tables(loads: dict[datetime, Inputs]) -> dict[str, list]:
    """Build archive tables from daily inputs keyed by load time."""
    tables = {name: [] for name in schemas.LANDING_SCHEMAS} | {
        "campaigns": CAMPAIGNS,
        "message_types": MESSAGE_TYPES,
    }
    for loaded_at, inputs in loads.items():
        tables["listings"] += [
            row | {"loaded_at": loaded_at} for row in inputs.listings
        ]
        tables["address_status"] += [
            row | {"loaded_at": loaded_at} for row in inputs.statuses
        ]
        tables["send_log"] += [
            (loaded_at, line) for line in inputs.sends[len(tables["send_log"]) :]
        ]
        tables["reply_log"] += [(loaded_at, line) for line in inputs.replies]
    return tables
