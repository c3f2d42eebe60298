"""Allow or block URLs by the longest matching rule, looked up in a broadcast trie.

A rule is a host and a path prefix, such as ``example.com/en/``. It matches URLs on that host or its subdomains whose
path has that prefix. The trie keys each rule by its reversed host labels followed by its path segments, so lookup cost
depends on the length of the URL, not the number of rules.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrail.llm.frames import broadcast_model, text_or_empty, unnest_row, nest_row
from coldtrail.storage.scratch import materialize

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches are compared field by field, so field order defines precedence; "block" sorts after "allow".
_MATCH_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)
# Sentinel keys for a host's path subtree and the rules ending at a node. They can't collide with labels or segments.
_PATHS, _ENDINGS = 0, 1


def parse_rules(lines: DataFrame, line_column: str = "value") -> DataFrame:
    """Read lines like ``block example.com/en/`` as ``verdict``, ``host`` and ``path``.

    Null, blank and ``#`` lines are skipped. Any other line that is not a rule fails the job.
    """
    line = F.regexp_replace(text_or_empty(line_column), r"^\s+|\s+$", "")
    pattern = rf"^({'|'.join(VERDICTS)})\s+([^/\s]+)(\S*)$"
    validated = F.when(line.rlike(pattern), line).otherwise(
        F.raise_error(F.concat(F.lit("not a URL rule: "), line))
    )
    fields = (F.regexp_extract(validated, pattern, group) for group in (1, 2, 3))
    return (
        lines.filter(line.rlike("^[^#]"))
        .select(*fields)
        .toDF("verdict", "host", "path")
    )


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    trie_characters: int = 4_000_000,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (or null) and its ``verdict`` (or ``default``).

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``. It is ASCII-lowercased and keeps any port or
    user info. The path runs from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    Ties on rule length go to the longer host, then to block. Rules with no host or an unknown verdict are ignored, and
    a null rule path is treated as empty. Rows are processed independently, and other columns are preserved unless an
    output column has the same name.

    Each trie holds up to about ``trie_characters`` characters of rules (roughly 200 MB by default). Larger rule sets
    are partitioned across several tries, with one pass over the data per trie.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    rules = rules.select(
        "verdict",
        _ascii_lower(text_or_empty("host")).alias("host"),
        text_or_empty("path").alias("path"),
    )
    rules = rules.filter(
        F.col("verdict").isin(*VERDICTS) & (F.col("host") != "")
    ).distinct()
    n_shards = (
        rules.agg(F.sum(F.length("host") + F.length("path"))).first()[0] or 0
    ) // trie_characters + 1

    host, path = (
        F.regexp_extract(text_or_empty(url_column), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    df = nest_row(pages, host=_ascii_lower(host), path=path)
    for shard in range(n_shards):
        shard_rules = rules.filter(
            F.pmod(F.xxhash64("host", "path"), n_shards) == shard
        )
        trie = broadcast_model(pages.sparkSession, RuleTrie(shard_rules.collect()))
        df = df.withColumn(
            "match",
            F.greatest("match", _best_match(trie)) if shard else _best_match(trie),
        )
        if shard + 1 < n_shards:
            df = materialize(df)
            trie.destroy()
    verdict = F.coalesce("match.verdict", F.lit(default))
    return unnest_row(
        df,
        {
            "host": F.col("host"),
            "path": F.col("path"),
            "rule": F.col("match.rule"),
            "verdict": verdict,
        },
    )


class RuleTrie:
    """A trie of ``(verdict, host, path)`` rules, with all edges in one dict keyed by ``(parent node, label)``."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._edges = {}
        for verdict, host, path in rules:
            # A rule's last segment only has to be a prefix of the corresponding URL segment.
            *segments, prefix = path.split("/")
            node = 0
            for label in (*reversed(host.split(".")), _PATHS, *segments):
                node = self._edges.setdefault((node, label), len(self._edges) + 1)
            prefixes = self._edges.setdefault((node, _ENDINGS), {}).setdefault(
                len(prefix), {}
            )
            match = (len(host + path), len(host), verdict, host + path)
            prefixes[prefix] = max(match, prefixes.get(prefix, match))

    def best_match(self, host: str, path: str) -> tuple[int, int, str, str] | None:
        """Return the matching rule with the highest precedence, or None if no rule matches."""
        matches, node, segments = [], 0, path.split("/")
        for label in reversed(host.split(".")):
            if (node := self._edges.get((node, label))) is None:
                break
            matches += self._path_matches(self._edges.get((node, _PATHS)), segments)
        return max(matches, default=None)

    def _path_matches(self, node: int | None, segments: list[str]) -> list[tuple]:
        matches = []
        for segment in segments:
            if node is None:
                break
            by_length = self._edges.get((node, _ENDINGS), {})
            matches += [
                prefixes[segment[:length]]
                for length, prefixes in by_length.items()
                if segment[:length] in prefixes
            ]
            node = self._edges.get((node, segment))
        return matches


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _best_match(trie: Broadcast) -> Column:
    @F.arrow_udf("length int, host_length int, verdict string, rule string")
    def best_match_udf(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            map(trie.value.best_match, hosts.to_pylist(), paths.to_pylist()),
            _MATCH_TYPE,
        )

    return best_match_udf("host", "path")
