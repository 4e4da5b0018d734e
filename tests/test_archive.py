"""Tests for text archive ingestion and the downstream study pipeline."""

import math
from pathlib import Path

import pytest

from halfstar.plans import study
from halfstar.plans.inputs_sql import GENRE_BRIDGE_CTE, IS_USABLE, build_bias_model_ctes
from halfstar.sources.versions import require_version
from tests.support import assert_same_rows, query_duckdb, collect_sorted_rows

# All lines are synthetic, and the malformed ones are intentionally invalid.
VALID_RATING_LINES = {
    "7::42::3.5::946684800": (7, 42, 3.5, 946684800),
    " 007 :: 42 :: 4.00 :: -1 ": (7, 42, 4.0, -1),
    "8::43::NA::": (8, 43, None, None),
    "8::44:: :: NA ": (8, 44, None, None),
    "999999999999999999::42::-10::0": (999999999999999999, 42, -10.0, 0),
}
MALFORMED_RATING_LINES = [
    "",
    "userId::movieId::rating::timestamp",
    "1::2::3",
    "1::2::3::4::5",
    "1:::2::3::4",
    "1::2::3,5::4",
    "1::2::nan::4",
    "1::2::.5::4",
    "1::2::3.::4",
    "1\t::2::3::4",
    '"1"::2::3::4',
    "-1::2::3::4",
    "::2::3::4",
    "١::2::3::4",
    "1000000000000000000::2::3::4",
    "1::2::3::4 ",
]
MOVIE_LINES = {
    '42::"Long Road", The\\ (1999)::Drama': (42, '"Long Road", The\\ (1999)', "Drama"),
    "42::Été::Farce": (42, "Été", "Farce"),
    " 43 ::a: b::c::d": (43, "a: b", "c::d"),
    "1::a:::b": (1, "a", ":b"),
    "2::a": (2, "a", ""),
    "x3::a::b": (None, "a", "b"),
    "": (None, "", ""),
}


def write_lines(path: Path, lines) -> None:
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


@pytest.fixture
def archive_dir(tmp_path) -> str:
    directory = tmp_path / "archive"
    directory.mkdir()
    write_lines(directory / "ratings.dat", VALID_RATING_LINES)
    write_lines(directory / "ratings 1+2.dat", MALFORMED_RATING_LINES)
    write_lines(directory / "movies.dat", MOVIE_LINES)
    return str(directory)


def test_rating_lines_are_parsed_or_retained_as_malformed(spark, archive_dir):
    valid_rows = {
        ("ratings.dat", *values, None) for values in VALID_RATING_LINES.values()
    }
    malformed_rows = {
        ("ratings 1+2.dat", None, None, None, None, line)
        for line in MALFORMED_RATING_LINES
    }
    assert (
        set(collect_sorted_rows(study.read_ratings(spark, archive_dir)))
        == valid_rows | malformed_rows
    )


def test_movie_text_is_preserved_verbatim(spark, archive_dir):
    assert set(collect_sorted_rows(study.read_movies(spark, archive_dir))) == set(
        MOVIE_LINES.values()
    )


def test_archive_load_is_idempotent(spark, archive_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    first_load = collect_sorted_rows(
        study.load_rating_archive(spark, archive_dir, output_dir)
    )
    study.load_rating_archive(spark, archive_dir, output_dir)
    version = require_version(spark, output_dir)
    assert collect_sorted_rows(version.read("ratings")) == first_load
    assert {row[:4] for row in first_load} == set(VALID_RATING_LINES.values())
    assert {row[1]: row[5] for row in first_load} == {42: "Drama", 43: "c::d", 44: None}
    quarantine_counts = dict(
        version.read("quarantine").groupBy("file_name").count().collect()
    )
    assert quarantine_counts == {
        "ratings 1+2.dat": len(MALFORMED_RATING_LINES),
        "movies.dat": 2,
    }


def test_study_resumes_and_scores_held_out_rows(
    spark, small_dir, tmp_path, monkeypatch
):
    def query_lines(sql):
        return query_duckdb(small_dir, sql).column(0).to_pylist()

    rating_line = "concat(user_id, '::', movie_id, '::', rating, '::', ts)"
    write_lines(
        tmp_path / "ratings.dat", query_lines(f"SELECT {rating_line} FROM ratings")
    )
    movie_line = "concat(movie_id, '::::', genres)"
    write_lines(
        tmp_path / "movies.dat", query_lines(f"SELECT {movie_line} FROM movies")
    )
    output_dir = tmp_path / "out"

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "fit", raise_interrupted)
        study.archive_to_validation_score(spark, str(tmp_path), str(output_dir))
    existing_files = set(output_dir.rglob("part-*"))
    result = study.archive_to_validation_score(
        spark, str(tmp_path), str(output_dir)
    ).toArrow()
    new_files = set(output_dir.rglob("part-*")) - existing_files
    assert {path.relative_to(output_dir).parts[0] for path in new_files} == {
        "model",
        "validation",
    }

    rating_columns = "user_id, movie_id, rating"
    valid_ratings = query_duckdb(
        small_dir, f"SELECT {rating_columns} FROM ratings WHERE {IS_USABLE}"
    )
    assert_same_rows(result.select(valid_ratings.column_names), valid_ratings)
    report = require_version(spark, f"{output_dir}/validation").note["report"]
    penalties = {
        "movie": [report["l_i"]],
        "user": [report["l_u"]],
        "user_genre": [report["l_g_u"]],
    }
    ctes = f"""WITH {GENRE_BRIDGE_CTE},
        history AS (SELECT {rating_columns} FROM result WHERE split = 'development' AND pred IS NULL),
        held_out AS (SELECT {rating_columns} FROM result WHERE split = 'validation'),
        {build_bias_model_ctes(**penalties)}"""
    expected = query_duckdb(
        small_dir, f"{ctes} SELECT {rating_columns}, pred FROM tested", result=result
    )
    assert_same_rows(result.select(expected.column_names).drop_null(), expected)
    errors = expected["rating"].to_numpy() - expected["pred"].to_numpy()
    assert report["validation_rmse"] == pytest.approx(math.sqrt((errors**2).mean()))
    assert report["cross_validated_rmse"] == pytest.approx(
        report["validation_rmse"], rel=0.15
    )

    with pytest.raises(ValueError, match="other settings"):
        study.archive_to_validation_score(spark, str(tmp_path), str(output_dir), seed=2)
