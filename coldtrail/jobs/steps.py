"""Build steps, their execution order, and the dependencies that gate them."""

from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from datetime import date, datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from coldtrail.jobs import state
from coldtrail.plans import dimensions, facts, marts, staging
from coldtrail.sources.delivery import Delivery
from coldtrail.sources.lookups import read_lookup
from coldtrail.storage.location import Location, format_folder_timestamp
from coldtrail.storage.warehouse import Warehouse

QUARANTINE = "quarantine"
RUNS = "runs"


@dataclass(frozen=True)
class BuildOptions:
    """Configuration for a warehouse build.

    ``full_refresh`` reloads the reply fact table from the whole log; it never resets the lead history. With
    ``gated``, a failed relation blocks everything downstream. ``stop_after`` ends the build early,
    after the layer containing the named relation, which can't be a mart.
    """

    lookback_days: int = facts.LOOKBACK_DAYS
    full_refresh: bool = False
    gated: bool = False
    stop_after: str | None = None
    calendar_start: date = dimensions.CALENDAR_START
    calendar_end: date = dimensions.CALENDAR_END

    def as_notes(self) -> dict:
        """Return the options as a JSON-serializable dict."""
        return asdict(self) | {
            "calendar_start": str(self.calendar_start),
            "calendar_end": str(self.calendar_end),
        }

    @classmethod
    def from_notes(cls, data: dict) -> Self:
        """Deserialize options from a dict produced by ``as_notes``."""
        return cls(
            **data
            | {
                name: date.fromisoformat(data[name])
                for name in ("calendar_start", "calendar_end")
            }
        )


@dataclass
class Run:
    """The state of one build: its inputs, the tables ``built`` so far, and the existing data of ``skipped`` tables.

    Per-run tables are written to the ``journal`` directory. Only runs under ``RUNS`` count as warehouse progress.
    """

    files: Delivery
    lookups: Location
    warehouse: Warehouse
    time: datetime
    options: BuildOptions = BuildOptions()
    journal: str = RUNS
    built: dict[str, DataFrame] = field(default_factory=dict, init=False)
    skipped: dict[str, DataFrame | None] = field(default_factory=dict, init=False)

    def __getitem__(self, name: str) -> DataFrame:
        return self.built[name]

    @property
    def tables(self) -> dict[str, DataFrame | None]:
        """All built and skipped tables in this run, keyed by name."""
        return self.built | self.skipped


def run_table_name(run_time: datetime, name: str, journal: str = RUNS) -> str:
    """Return the name under which a per-run table is stored in the warehouse."""
    return f"{journal}/{format_folder_timestamp(run_time)}/{name}"


def _build_quarantine(run: Run) -> DataFrame:
    return staging.find_rejected_rows(
        {name: run.files.load(name) for name in staging.STRICT_INPUTS}
    )


def _build_dim_date(run: Run) -> DataFrame:
    return dimensions.dim_date(
        run.warehouse.spark, run.options.calendar_start, run.options.calendar_end
    )


def _build_snap_leads(run: Run) -> DataFrame:
    return state.merge_leads(
        run.warehouse, run["stg_leads"], run["stg_lead_status"], run.time
    )


def _build_fact_sends(run: Run) -> DataFrame:
    address_lookup_df = facts.address_to_lead(run["stg_leads"], run["stg_lead_status"])
    return facts.fact_sends(
        run["stg_sends"], run["message_types"], address_lookup_df, run["dim_lead"]
    )


def _build_fact_replies(run: Run) -> DataFrame:
    replies_since = partial(facts.replies_since, run["stg_replies"], run["fact_sends"])
    if run.options.full_refresh:
        return state.replace_replies(run.warehouse, replies_since(None))
    return state.upsert_replies(run.warehouse, replies_since, run.options.lookback_days)


def _build_weekly_funnel(run: Run) -> DataFrame:
    return marts.weekly_funnel(run["fact_sends"], run["fact_replies"], run["dim_date"])


def _build_reply_rates(run: Run) -> DataFrame:
    return marts.reply_rate_by_message_type(run["fact_sends"], run["fact_replies"])


def _build_training_set(run: Run) -> DataFrame:
    return marts.ml_training_set(
        run["fact_sends"], run["fact_replies"], run["dim_lead"]
    )


# Tables within a layer are independent of each other and are built concurrently.
Layer = dict[str, Callable[[Run], DataFrame]]

# These steps update their stored tables directly. Every other table is overwritten with its step's output.
INCREMENTAL_TABLES = ("snap_leads", "dim_lead", "fact_replies")

# Staging tables are stored too, to avoid reparsing the raw text for every downstream table and check.
CORE_LAYERS: tuple[Layer, ...] = (
    {
        "stg_leads": lambda run: staging.stage_leads(run.files.load("listings")),
        "stg_lead_status": lambda run: staging.stage_lead_status(
            run.files.load("address_status")
        ),
        "stg_sends": lambda run: staging.stage_sends(run.files.load("send_log")),
        "stg_replies": lambda run: staging.stage_replies(run.files.load("reply_log")),
        QUARANTINE: _build_quarantine,
        "campaigns": lambda run: read_lookup(run.lookups, "campaigns"),
        "message_types": lambda run: read_lookup(run.lookups, "message_types"),
    },
    {
        "snap_leads": _build_snap_leads,
        "dim_date": _build_dim_date,
        "dim_campaign": lambda run: run["campaigns"],
    },
    {"dim_lead": lambda run: state.update_lead_dimension(run.warehouse)},
    {"fact_sends": _build_fact_sends},
    {"fact_replies": _build_fact_replies},
)
MARTS: Layer = {
    "mart_weekly_funnel": _build_weekly_funnel,
    "mart_reply_rate_by_message_type": _build_reply_rates,
    "mart_ml_training_set": _build_training_set,
}

# In a gated build, a relation is skipped unless all of its listed dependencies have passed.
GATE_DEPENDENCIES = {
    "dim_campaign": ("campaigns",),
    "snap_leads": ("stg_leads", "stg_lead_status"),
    "dim_lead": ("snap_leads",),
    "fact_sends": ("stg_sends", "message_types", "dim_lead"),
    "fact_replies": ("stg_replies", "fact_sends"),
    "mart_weekly_funnel": ("fact_replies",),
    "mart_reply_rate_by_message_type": ("fact_replies",),
    "mart_ml_training_set": ("fact_replies",),
}
