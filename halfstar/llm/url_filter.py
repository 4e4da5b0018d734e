"""Allow or block pages by URL, using lists that may be too large to broadcast.

Blocklisted URLs and rules are stored as keys in one table and in a blocked Bloom filter, which also
contains the hosts that have rules. The filter is probed first with a page's host suffixes, then
with its canonical URL and the path prefixes under any matching suffixes, so most pages need only a
few probes however varied the rules are. Pages with no candidate match are evaluated without a
shuffle. Candidate matches are joined with the table to remove false positives.
"""

from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.functions.sql import array, aliased_columns, struct
from halfstar.llm.bloom import (
    BITS_PER_KEY,
    BloomFilter,
    build_filter,
    filter_from_table,
)
from halfstar.llm.columns import wrap_in_struct
from halfstar.llm.urls import normalize_url, extract_host, extract_path
from halfstar.operators.skew import can_broadcast, lookup
from halfstar.sources.scratch import (
    SizedTable,
    materialize,
    scratch_scope,
    create_scratch_table,
)
from halfstar.sources.versions import new_version, require_version

VERDICTS = ("allow", "block")
ADDED_COLUMNS = ("host", "path", "rule", "verdict", "listed")
# Key prefixes for blocklisted URLs and for hosts with rules. Neither can occur in a host or path.
EXACT_MARKER = "#"
RULE_MARKER = "?"


@dataclass(frozen=True)
class UrlFilter:
    """A table of ``key`` and ``verdict`` entries, its Bloom filter, and the distinct rule shapes.

    A shape pairs a host label count with the path lengths of all rules for hosts with that count.
    """

    entries: SizedTable
    bloom: BloomFilter
    shapes: list[tuple[int, list[int]]]

    def judge(self, pages: DataFrame, url_column: str = "url") -> DataFrame:
        """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` columns to every row.

        A rule matches its host and all subdomains, as written in the URL, if the URL's path starts
        with the rule's path. The longest matching rule applies, and ``block`` wins ties. If no rule
        matches, ``rule`` is null and the page is blocked only if its canonical URL is blocklisted.

        A URL that is null or has no ``://`` has an empty host and path. Duplicate rows get the same
        verdict, and empty input produces empty output. Other columns pass through unless they
        share a name with an added column.
        """
        rows = wrap_in_struct(
            pages.drop(*ADDED_COLUMNS), url=col(url_column).cast("string")
        )
        with scratch_scope(pages.sparkSession) as keep:
            hits = keep(materialize(self._true_hits(rows.select("url"))))
        if can_broadcast(hits):
            joined = lookup(rows, hits, ["url"])
        else:
            probed = self._probed(rows)
            candidates = probed.filter("size(possible) > 0").drop("possible")
            unmatched = probed.filter("size(possible) = 0").drop("possible")
            joined = lookup(candidates, hits, ["url"]).unionByName(
                unmatched, allowMissingColumns=True
            )
        return joined.select(
            "row.*",
            *aliased_columns(
                host=extract_host("url"),
                path=extract_path("url"),
                rule="fitting.rule",
                verdict="coalesce(fitting.verdict, if(listed, 'block', 'allow'))",
                listed="listed IS TRUE",
            ),
        )

    def drop_blocked(self, pages: DataFrame, url_column: str = "url") -> DataFrame:
        """Return the rows that :meth:`judge` allows, with their original columns."""
        evaluated = self.judge(wrap_in_struct(pages, url=col(url_column)))
        return evaluated.filter("verdict = 'allow'").select("row.*")

    def with_rule_keys(self, df: DataFrame) -> DataFrame:
        """Add ``rule_keys``: the host suffix and path prefix pairs of ``url`` a rule may match."""
        if not self.shapes:
            return df.selectExpr("*", "CAST(array() AS ARRAY<STRING>) AS rule_keys")
        shapes = array(
            struct(n_labels=n, lengths=array(map(str, lengths)))
            for n, lengths in self.shapes
        )
        suffix = "substring_index(host, '.', -shape.n_labels)"
        # Shapes are sorted by label count, so dropping those too long for a host preserves indexes.
        eligible_shapes = (
            f"filter({shapes}, shape -> shape.n_labels <= size(split(host, '[.]')))"
        )
        host_keys = (
            f"transform({eligible_shapes}, shape -> concat('{RULE_MARKER}', {suffix}))"
        )
        prefix_lengths = "filter(shape.lengths, n -> n <= length(path))"
        keys = f"transform({prefix_lengths}, n -> concat({suffix}, left(path, n)))"
        keys_by_shape = f"zip_with({shapes}, is_ruled, (shape, passed) -> if(passed, {keys}, array()))"
        # A single-row generator stops the nested lambdas from being inlined into the next probe's
        # argument, where Spark cannot evaluate them.
        return (
            df.select(
                "*",
                *aliased_columns(
                    host=extract_host("url"), path=extract_path("url"), hosts=host_keys
                ),
            )
            .withColumn("is_ruled", self.bloom.may_hold("hosts"))
            .selectExpr(
                *df.columns,
                f"explode_outer(array(flatten({keys_by_shape}))) AS rule_keys",
            )
        )

    def _probed(self, df: DataFrame) -> DataFrame:
        """Add ``possible``: the keys of ``url`` that the Bloom filter might contain."""
        exact_key = (
            f"array(concat('{EXACT_MARKER}', coalesce({normalize_url('url')}, '')))"
        )
        candidate_keys = "array_compact(zip_with(keys, passes, (key, passed) -> if(passed, key, NULL)))"
        return (
            self.with_rule_keys(df)
            .selectExpr("*", f"concat({exact_key}, rule_keys) AS keys")
            .withColumn("passes", self.bloom.may_hold("keys"))
            .select(*df.columns, *aliased_columns(possible=candidate_keys))
        )

    def _true_hits(self, urls: DataFrame) -> DataFrame:
        """Return each matched ``url`` with its longest rule (``fitting``) and ``listed`` flag."""
        exploded = self._probed(urls).selectExpr(
            "url", "explode_outer(possible) AS key"
        )
        candidates = create_scratch_table(exploded.filter("key IS NOT NULL"))
        is_exact = f"startswith(key, '{EXACT_MARKER}')"
        longest_match = (
            f"max({struct(length='length(key)', verdict='verdict', rule='key')})"
        )
        matching_rule = f"{longest_match} FILTER (WHERE NOT {is_exact})"
        return (
            lookup(candidates, self.entries, ["key"], "inner")
            .groupBy("url")
            .agg(*aliased_columns(fitting=matching_rule, listed=f"any({is_exact})"))
        )


def build_url_filter(
    blocklist: DataFrame,
    rules: DataFrame | None = None,
    bits_per_key: float = BITS_PER_KEY,
) -> UrlFilter:
    """Build a filter from the ``url`` column of ``blocklist`` and (host, path, verdict) ``rules``.

    Null and blank URLs are ignored. A null rule path is treated as empty. Rules with no host, or
    with a host and path that no URL can have, are ignored. Duplicate entries are allowed, and
    ``block`` wins conflicts. A verdict other than ``allow`` or ``block`` raises an error.
    ``bits_per_key`` trades Bloom filter size against join cost and never affects a verdict.
    """
    entries = blocklist.select(
        *aliased_columns(
            key=f"concat('{EXACT_MARKER}', {normalize_url('url')})",
            verdict="'block'",
            shape="NULL",
        )
    )
    if rules is not None:
        entries = entries.union(_rule_entries(rules))
    stored = materialize(
        entries.groupBy("key")
        .agg(*aliased_columns(verdict="max(verdict)", shape="max(shape)"))
        .filter(f"key <> '{EXACT_MARKER}'"),
        shapes="collect_set(shape)",
        n_rules="count(shape)",
    )
    host_key = f"concat('{RULE_MARKER}', substring_index(key, '/', 1))"
    keys = stored.frame[["key"]].union(
        stored.frame.filter("shape IS NOT NULL").selectExpr(host_key)
    )
    bloom = build_filter(keys, stored.rows + stored.figures["n_rules"], bits_per_key)
    shapes = groupby(sorted(stored.figures["shapes"]), key=lambda shape: shape[0])
    return UrlFilter(
        stored, bloom, [(n, [length for _, length in group]) for n, group in shapes]
    )


def save_url_filter(spark: SparkSession, url_filter: UrlFilter, path: str) -> None:
    """Atomically replace the filter at ``path``, so later crawls need not reread the lists."""
    with new_version(spark, path) as version:
        version.write(
            entries=url_filter.entries.frame, bloom=url_filter.bloom.as_table(spark)
        )
        version.note.update(
            n_bytes=url_filter.entries.n_bytes, shapes=url_filter.shapes
        )


def load_url_filter(spark: SparkSession, path: str) -> UrlFilter:
    """Load the latest complete version of the filter at ``path``."""
    version = require_version(spark, path)
    entries = SizedTable(version.read("entries"), version.note["n_bytes"])
    shapes = list(map(tuple, version.note["shapes"]))
    return UrlFilter(entries, filter_from_table(version.read("bloom")), shapes)


def _rule_entries(rules: DataFrame) -> DataFrame:
    rule_urls = rules.selectExpr(
        "concat('://', host, coalesce(path, '')) AS url", "path", "verdict"
    )
    verdict_error = f'raise_error("A rule\'s verdict must be one of {VERDICTS}")'
    host = extract_host("url")
    path = extract_path("url")
    return rule_urls.filter(f"{host} <> '' AND {path} = coalesce(path, '')").select(
        *aliased_columns(
            key=f"concat({host}, {path})",
            verdict=f"if(verdict IN {VERDICTS}, verdict, {verdict_error})",
            shape=array([f"size(split({host}, '[.]'))", f"length({path})"]),
        )
    )
