"""Measure whether calendar effects explain ratings beyond the movie and user effects."""

from dataclasses import replace

from pyspark.sql import DataFrame

from halfstar.functions.dates import iso_weekday, season, utc_date, weekend
from halfstar.functions.sql import array, aliased_columns, number, struct
from halfstar.functions.stars import clamp
from halfstar.models.bias import fit_with_residuals
from halfstar.models.recipes import BASELINE, Recipe
from halfstar.sources.scratch import materialize

CALENDAR_UNITS = {
    "month": "month(day)",
    "season": season("day"),
    "weekday": iso_weekday("day"),
    "weekend": weekend("day"),
}
# Calendar units evaluated as model effects, mapped to their periods.
EFFECT_PERIODS = {"month": range(1, 13), "weekend": range(2)}
CALENDAR_PENALTY = 5.0


def compute_calendar_effects(
    ratings: DataFrame, recipe: Recipe = BASELINE
) -> DataFrame:
    """Return the count, mean rating and mean residual per calendar ``unit`` and ``period``."""
    _, residuals = fit_with_residuals(ratings, recipe)
    periods = array(
        struct(unit=f"'{unit}'", period=sql) for unit, sql in CALENDAR_UNITS.items()
    )
    return (
        residuals.filter("ts IS NOT NULL")
        .groupBy(*aliased_columns(day=utc_date()))
        .agg(
            *aliased_columns(
                n="count(*)", ratings="sum(rating)", residuals="sum(residual)"
            )
        )
        .selectExpr(f"inline({periods})", "n", "ratings", "residuals")
        .groupBy("unit", "period")
        .agg(
            *aliased_columns(
                n_ratings="sum(n)",
                avg_rating="sum(ratings) / sum(n)",
                avg_residual="sum(residuals) / sum(n)",
            )
        )
    )


def compare_calendar_models(
    train: DataFrame,
    test: DataFrame,
    recipe: Recipe = BASELINE,
    penalty: float = CALENDAR_PENALTY,
) -> DataFrame:
    """Return the test RMSE with no calendar effect and with each shared or per-user effect.

    There are few periods, so they are pivoted into columns of a single per-user aggregation. The
    shared effects are computed from its column totals.
    """
    model, residuals = fit_with_residuals(train, recipe)
    sums = {}
    for unit, periods in EFFECT_PERIODS.items():
        for period in periods:
            sums[f"n_{unit}_{period}"] = f"sum(1) FILTER (WHERE {unit} = {period})"
            sums[f"left_{unit}_{period}"] = (
                f"sum(residual) FILTER (WHERE {unit} = {period})"
            )
    by_user = (
        _with_periods(residuals)
        .groupBy("user_id")
        .agg(*aliased_columns(b_u="max(b_u)", **sums))
    )
    users = materialize(by_user, **{name: f"sum({name})" for name in sums})
    totals = {name: number(total) for name, total in users.figures.items()}

    def build_effect_sql(unit: str, sum_exprs: dict[str, str]) -> str:
        cases = " ".join(
            f"WHEN {period} THEN {sum_exprs[f'left_{unit}_{period}']} "
            f"/ ({sum_exprs[f'n_{unit}_{period}']} + {number(penalty)})"
            for period in EFFECT_PERIODS[unit]
        )
        return f"coalesce(CASE {unit} {cases} END, 0D)"

    variants = {"none": "0D"}
    for unit in EFFECT_PERIODS:
        variants[unit] = build_effect_sql(unit, totals)
        variants[f"user_{unit}"] = build_effect_sql(unit, {name: name for name in sums})
    errors = array(
        struct(
            variant=f"'{name}'",
            n_tested="count(*)",
            rmse=f"sqrt(avg(pow(rating - {clamp(f'score_{name}')}, 2)))",
        )
        for name in variants
    )
    return (
        _with_periods(
            replace(model, users=users).predict(test).filter("score IS NOT NULL")
        )
        .selectExpr(
            "rating",
            *(f"score + {b_t} AS score_{name}" for name, b_t in variants.items()),
        )
        .agg(*aliased_columns(errors=errors))
        .selectExpr("inline(errors)")
    )


def _with_periods(df: DataFrame) -> DataFrame:
    periods = (f"{CALENDAR_UNITS[unit]} AS {unit}" for unit in EFFECT_PERIODS)
    return df.selectExpr("*", f"{utc_date()} AS day", *periods)
