"""Row-level and key-level data quality rules, evaluated in a single pass.

Each relation is scanned once and all rules share one aggregation, regardless of the number of rules. Each row
emits the values to validate, and parent tables emit their reference values. Relations are never joined to each
other, and partial aggregation combines repeated values before the shuffle, so hot keys cause no skew. A key
column is emitted once even if several rules use it, and hashed keys are shuffled as 16-byte binary values.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.functions.columns import create_literal_df, named_exprs, union_all

# Tables by name. None marks a table that was never built, which is treated as empty.
Relations = Mapping[str, DataFrame | None]

_IS_DIGEST = "(octet_length(value) = 32 AND value RLIKE '[0-9a-f]{32}') IS TRUE"


@dataclass(frozen=True)
class Rule:
    """A data quality rule that flags a relation's rows matching ``suspects``, grouped by ``value``.

    ``suspects`` and ``value`` are SQL expressions. A value passes if at most ``tolerated`` matching rows have
    it, or if it exists in ``parent``, a (relation, column) pair. Failures are counted as rows, or as distinct
    values if ``per_value`` is set.
    """

    relation: str
    name: str
    column: str
    suspects: str
    value: str = "NULL"
    tolerated: int = 0
    parent: tuple[str, str] | None = None
    per_value: bool = False


def unique(relation: str, column: str) -> Rule:
    """Require the column's non-null values to be unique."""
    return Rule(
        relation,
        "unique",
        column,
        f"{column} IS NOT NULL",
        column,
        tolerated=1,
        per_value=True,
    )


def not_null(relation: str, *columns: str) -> list[Rule]:
    """Require each of the columns to be non-null."""
    return [
        Rule(relation, "not_null", column, f"{column} IS NULL") for column in columns
    ]


def accepted_values(relation: str, column: str, values: Sequence[str]) -> Rule:
    """Require every non-null value to be one of ``values``."""
    in_list = ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
    return Rule(
        relation,
        "accepted_values",
        column,
        f"{column} NOT IN ({in_list})",
        column,
        per_value=True,
    )


def accepted_values_from(relation: str, column: str, lookup: str) -> Rule:
    """Require every non-null value to exist in the column of the same name in ``lookup``."""
    predicate = f"{column} IS NOT NULL"
    return Rule(
        relation,
        "accepted_values",
        column,
        predicate,
        column,
        parent=(lookup, column),
        per_value=True,
    )


def relationship(
    relation: str, column: str, parent: str, parent_column: str | None = None
) -> Rule:
    """Require every non-null foreign key to exist in ``parent``. ``parent_column`` defaults to ``column``."""
    parent_key = (parent, parent_column or column)
    return Rule(
        relation,
        "relationships",
        column,
        f"{column} IS NOT NULL",
        column,
        parent=parent_key,
    )


def get_required_relations(rules: Sequence[Rule]) -> list[str]:
    """Return the names of the relations the rules read, including parent relations."""
    return sorted(
        {rule.relation for rule in rules}
        | {rule.parent[0] for rule in rules if rule.parent}
    )


def find_violations(relations: Relations, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule and violating value (cast to string), with its row count."""
    return (
        _count_rule_values(relations, rules)
        .filter("offends")
        .select("relation", "check_name", "column_name", "value", "occurrences")
    )


def count_failures(relations: Relations, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its ``failures`` count, which is 0 if the rule passes."""
    return (
        _count_rule_values(relations, rules)
        .groupBy("relation", "check_name", "column_name")
        .agg(
            *named_exprs(
                failures="sum(CASE WHEN NOT offends THEN 0 WHEN per_value THEN 1 ELSE occurrences END)"
            )
        )
    )


class _Probe(NamedTuple):
    """A ``value`` expression evaluated on the rows of a relation that match the ``rows`` predicate."""

    relation: str
    rows: str
    value: str


def _build_probes(rule: Rule) -> tuple[_Probe, _Probe]:
    """Return the rule's probe and the domain probe it is compared with: its parent's, or its own if it has none."""
    rule_probe = _Probe(rule.relation, rule.suspects, rule.value)
    if rule.parent is None:
        return rule_probe, rule_probe
    parent, column = rule.parent
    return rule_probe, _Probe(parent, f"{column} IS NOT NULL", column)


def _count_rule_values(relations: Relations, rules: Sequence[Rule]) -> DataFrame:
    """Count occurrences per rule and observed value, returning at least one row per rule.

    Probes that share a domain are counted in one array, one slot each, with the domain probe in slot 0.
    """
    domains: dict[_Probe, dict[_Probe, int]] = {}
    rule_rows = []
    for rule in rules:
        rule_probe, domain = _build_probes(rule)
        slots = domains.setdefault(domain, {domain: 0})
        slot_info = (
            list(domains).index(domain),
            slots.setdefault(rule_probe, len(slots)),
            rule.parent is not None,
        )
        rule_rows.append(
            (
                *slot_info,
                rule.relation,
                rule.name,
                rule.column,
                rule.tolerated,
                rule.per_value,
            )
        )
    rule_metadata = create_literal_df(
        next(df.sparkSession for df in relations.values() if df is not None),
        rule_rows,
        domain="int",
        slot="int",
        has_parent="boolean",
        relation="string",
        check_name="string",
        column_name="string",
        tolerated="int",
        per_value="boolean",
    )

    exprs_by_relation = defaultdict(list)
    for domain_id, slots in enumerate(domains.values()):
        for probe, slot in slots.items():
            exprs_by_relation[probe.relation].append(
                f"{domain_id}, {probe.rows}, CAST({probe.value} AS string), {slot}"
            )
    probe_dfs = [
        relations[name]
        .selectExpr(
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (domain, applies, value, slot)"
        )
        .filter("applies")
        .drop("applies")
        for name, exprs in exprs_by_relation.items()
        if relations[name] is not None
    ]
    placeholders = rule_metadata.selectExpr(
        "domain", "string(NULL) AS value", "int(NULL) AS slot"
    )
    counts_sql = ", ".join(
        f"count_if(slot = {slot})"
        for slot in range(max(map(len, domains.values()), default=1))
    )
    return (
        union_all([placeholders, *probe_dfs])
        .selectExpr("*", f"{_IS_DIGEST} AS is_digest")
        .groupBy(
            "domain",
            "is_digest",
            *named_exprs(packed="if(is_digest, unhex(value), binary(value))"),
        )
        .agg(*named_exprs(counts=f"array({counts_sql})"))
        .selectExpr(
            "domain",
            "if(is_digest, lower(hex(packed)), string(packed)) AS value",
            "counts",
        )
        .join(F.broadcast(rule_metadata), "domain")
        .selectExpr("*", "counts[slot] AS occurrences")
        .selectExpr(
            "*",
            "occurrences > tolerated AND NOT (has_parent AND counts[0] > 0) AS offends",
        )
    )
