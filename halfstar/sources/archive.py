"""Readers for the text archive: headerless, unquoted UTF-8 files delimited by ``::``.

Rating files contain ``user_id::movie_id::rating::ts`` and movie files ``movie_id::title::genres``.
Malformed lines never fail the read; they are kept with their source file name for quarantine.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from halfstar.functions.sql import aliased_columns
from halfstar.sources.tables import BYTES_PER_BATCH, RATING_COLUMNS

RATING_FILES = "ratings*"
MOVIE_FILES = "movies*"
# Partition directory prefix for multipart files, and Spark's placeholder for an empty value.
PARTITION_DIR_PREFIX = "file_name="
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Line format. Fields may be padded with spaces; an empty or NA rating or timestamp is null.
SEPARATOR = "::"
ID_PATTERN = " *+[0-9]{1,18} *+"
RATING_PATTERN = r" *+(?:-?[0-9]++(?:\.[0-9]++)?|NA)? *+"
TIMESTAMP_PATTERN = " *+(?:-?[0-9]{1,18}|NA)? *+"
RATING_LINE_PATTERN = SEPARATOR.join(
    [ID_PATTERN, ID_PATTERN, RATING_PATTERN, TIMESTAMP_PATTERN]
)


@dataclass(frozen=True)
class Archive:
    """Parsed ratings, deduplicated movies, and malformed lines from both file types."""

    ratings: DataFrame
    movies: DataFrame
    bad_lines: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at a path or glob pattern into ``file_name`` and ``line`` columns.

    A large file may also arrive as part files in a directory named ``file_name=<name>``.
    """
    return _load_lines(spark.read, path)


def stream_lines(
    spark: SparkSession, path: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream files as they arrive in a directory, with the same schema as :func:`read_lines`."""
    return _load_lines(
        spark.readStream.option("maxBytesPerTrigger", bytes_per_batch), path
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse each line into four fields. Malformed lines yield nulls and are kept in ``bad_line``."""
    is_valid = rf"line RLIKE r'\A{RATING_LINE_PATTERN}\z'"
    return lines.selectExpr(
        "file_name",
        "line",
        f"if({is_valid}, split(line, '{SEPARATOR}'), NULL) AS fields",
    ).selectExpr(
        "file_name",
        "try_cast(fields[0] AS BIGINT) AS user_id",
        "try_cast(fields[1] AS BIGINT) AS movie_id",
        "try_cast(fields[2] AS DOUBLE) AS rating",
        "try_cast(fields[3] AS BIGINT) AS ts",
        "if(fields IS NULL, line, NULL) AS bad_line",
    )


def parse_movies(lines: DataFrame) -> DataFrame:
    """Split each line on its first two separators; missing fields become empty strings.

    A line without a valid ID has a null ``movie_id`` and its raw text in ``bad_line``.
    """
    is_valid = rf"fields[0] RLIKE r'\A{ID_PATTERN}\z'"
    return lines.selectExpr("*", f"split(line, '{SEPARATOR}', 3) AS fields").selectExpr(
        "file_name",
        f"if({is_valid}, try_cast(fields[0] AS BIGINT), NULL) AS movie_id",
        "coalesce(get(fields, 1), '') AS title",
        "coalesce(get(fields, 2), '') AS genres",
        f"if({is_valid}, NULL, line) AS bad_line",
    )


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the rows that parsed successfully."""
    return parsed.filter("bad_line IS NULL").drop("bad_line")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``bad_line`` for the rows that failed to parse."""
    return parsed.filter("bad_line IS NOT NULL").select("file_name", "bad_line")


def read_archive(spark: SparkSession, archive_dir: str) -> Archive:
    """Parse the files or directories matching ``ratings*`` and ``movies*`` in ``archive_dir``.

    Movies are deduplicated by ID, keeping the row that sorts first by title, then genres.
    """
    ratings = parse_ratings(read_lines(spark, f"{archive_dir}/{RATING_FILES}"))
    movies = parse_movies(read_lines(spark, f"{archive_dir}/{MOVIE_FILES}"))
    deduplicated_movies = (
        filter_valid_rows(movies)
        .groupBy("movie_id")
        .agg(*aliased_columns(details="min(struct(title, genres))"))
        .select("movie_id", "details.*")
    )
    return Archive(
        ratings=filter_valid_rows(ratings).select(*RATING_COLUMNS),
        movies=deduplicated_movies,
        bad_lines=bad_lines(ratings).unionByName(bad_lines(movies)),
    )


def _load_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Load lines, deriving ``file_name`` per path so single and multipart files can be mixed."""

    def url_decode(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    parent_dir = (
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    )
    encoded_name = f"replace(substr({parent_dir}, {len(PARTITION_DIR_PREFIX) + 1}), '{HIVE_DEFAULT_PARTITION}', '')"
    partition_value = url_decode(url_decode(encoded_name))
    base_name = url_decode("_metadata.file_name")
    file_name = f"if(startswith({parent_dir}, '{PARTITION_DIR_PREFIX}'), {partition_value}, {base_name}) AS file_name"
    lines = reader.schema("value STRING").text(path, recursiveFileLookup=True)
    return lines.selectExpr(file_name, "value AS line")
