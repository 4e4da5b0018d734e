"""Exact edit-distance self-join of strings, based on Pass-Join (Li, Deng, Wang and Feng, 2011).

If a string is split into k + 1 segments, any k edits leave at least one segment intact and near its
original position. Strings are indexed by segment, and each probes the index for strings of equal or
shorter length. A very common segment, such as a year, creates a skewed bucket in which every string
would be paired. Such buckets are split recursively by removing the shared segment and segmenting
the remainder.
"""

import functools
import itertools

from pyspark.sql import DataFrame

from halfstar.functions.sql import aliased_columns
from halfstar.operators.skew import lookup
from halfstar.sources.scratch import materialize, scratch_scope, create_scratch_table

# A bucket is skewed if it has more than this many indexed strings. Each further split may put a
# string in two skewed buckets, so the threshold doubles at each level.
CROWD = 32


def find_similar_strings(
    strings: DataFrame, max_edits: int = 2, skew_threshold: int = CROWD
) -> DataFrame:
    """Find each unique pair of distinct ``text`` values within edit distance ``max_edits``.

    Returns ``text``, the lexicographically greater ``other_text`` and their Levenshtein
    ``distance`` in code points. Nulls never match, and input values are deduplicated.
    """
    if max_edits < 1:
        raise ValueError(
            f"Distinct strings are at least one edit apart, not {max_edits}"
        )
    # Index each string under its own length; probe that length and those up to max_edits shorter.
    rows = (
        strings.filter("text IS NOT NULL")
        .select("text")
        .distinct()
        .selectExpr(
            "text",
            f"explode(sequence(-1, least({max_edits}, length(text)))) AS surplus",
        )
        .selectExpr(
            "text",
            "text AS rest",
            "surplus >= 0 AS probes",
            "greatest(surplus, 0) AS surplus",
        )
        .selectExpr("*", "0L AS bucket")
    )
    with scratch_scope(strings.sparkSession) as retain:
        matches = []
        for level in itertools.count():
            rows = create_scratch_table(_explode_segments(rows, max_edits))
            bucket_sizes = rows.filter("NOT probes").groupBy("bucket").count()
            skewed_buckets = materialize(
                bucket_sizes.filter(f"count > {skew_threshold << level}").select(
                    "bucket"
                )
            )
            unskewed_rows = (
                lookup(rows, skewed_buckets, ["bucket"], "left_anti")
                if skewed_buckets.rows
                else rows
            )
            matches.append(_verified(unskewed_rows, max_edits))
            if not skewed_buckets.rows:
                return retain(
                    materialize(functools.reduce(DataFrame.union, matches).distinct())
                ).frame
            rows = lookup(rows, skewed_buckets, ["bucket"], "left_semi")


def _explode_segments(rows: DataFrame, max_edits: int) -> DataFrame:
    """Explode each row by segment, removing the segment from ``rest`` and hashing it into ``bucket``.

    At least one intact segment is preceded by as many edits as segments, which bounds its shift.
    """
    segments_after_sql = f"({max_edits} - nth)"
    shifts_sql = f"sequence(greatest(-nth, surplus - {segments_after_sql}), least(nth, surplus + {segments_after_sql}))"
    segment_bounds = aliased_columns(
        n_indexed="length(rest) - surplus",
        start=f"int(nth * n_indexed DIV {max_edits + 1}) + shift",
        end=f"int((nth + 1) * n_indexed DIV {max_edits + 1}) + shift",
    )
    return (
        rows.selectExpr("*", f"explode(sequence(0, {max_edits})) AS nth")
        .selectExpr("*", f"explode(if(probes, {shifts_sql}, array(0))) AS shift")
        .select("*", *segment_bounds)
        .filter("start >= 0 AND end <= length(rest)")
        .selectExpr(
            "* EXCEPT (rest, bucket, nth, shift, n_indexed, start, end)",
            "concat(left(rest, start), substr(rest, end + 1)) AS rest",
            "xxhash64(bucket, n_indexed, nth, substr(rest, start + 1, end - start)) AS bucket",
        )
    )


def _verified(rows: DataFrame, max_edits: int) -> DataFrame:
    probe_side = rows.filter("probes").selectExpr("bucket", "text AS a")
    index_side = rows.filter("NOT probes").selectExpr("bucket", "text AS b")
    return (
        lookup(probe_side, index_side, ["bucket"], "inner")
        .filter("(length(a), a) > (length(b), b)")
        .selectExpr("*", f"levenshtein(a, b, {max_edits}) AS distance")
        .filter("distance > 0")
        .selectExpr("least(a, b) AS text", "greatest(a, b) AS other_text", "distance")
    )
