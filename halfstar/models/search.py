"""Local search for regularization penalties without a fixed grid."""

import itertools
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from halfstar.models.errors import recipe_errors
from halfstar.models.recipes import Recipe
from halfstar.models.sums import FITTED, Sums, compute_sums
from halfstar.sources.scratch import create_scratch_table

MIN_GAIN = 1e-4
# Sums cover leading penalties within REACH steps; each pass scores recipes within LOOKAHEAD steps.
REACH = 4
LOOKAHEAD = 3


@dataclass
class _ErrorSurface:
    """A cache of test errors, with the materialized test rows used to score nearby recipes."""

    train: DataFrame
    test: DataFrame
    genres: DataFrame | None
    errors: dict[Recipe, float | None] = field(default_factory=dict)
    reachable: set[float] = field(default_factory=set)
    sums: Sums | None = None
    attached: DataFrame | None = None

    def around(self, centre: Recipe) -> dict[Recipe, float | None]:
        """Return the test RMSE of a recipe and of its immediate neighbours."""
        candidates = _get_neighbourhood(centre, 1)
        if any(recipe not in self.errors for recipe in candidates):
            if any(recipe.penalties[0] not in self.reachable for recipe in candidates):
                self._gather(_get_neighbourhood(centre, REACH))
            self._score(_get_neighbourhood(centre, LOOKAHEAD))
        return {recipe: self.errors[recipe] for recipe in candidates}

    def _gather(self, recipes: list[Recipe]) -> None:
        self.sums = compute_sums(self.train, recipes, self.genres, only_for=self.test)
        self.attached = create_scratch_table(self.sums.attach(self.test).filter(FITTED))
        self.reachable = {recipe.penalties[0] for recipe in recipes}

    def _score(self, recipes: list[Recipe]) -> None:
        unscored = [
            r
            for r in recipes
            if r not in self.errors and r.penalties[0] in self.reachable
        ]
        for row in recipe_errors(
            self.sums, self.attached, dict(enumerate(unscored))
        ).collect():
            self.errors[unscored[row.setting]] = row.rmse


def local_search(
    train: DataFrame,
    test: DataFrame,
    start: Recipe,
    genres: DataFrame | None = None,
    min_gain: float = MIN_GAIN,
) -> list[tuple[Recipe, float | None]]:
    """Greedily adjust one penalty by 1 per step while RMSE improves by more than ``min_gain``.

    Returns every recipe visited with its test RMSE. The test rows are materialized with their sums,
    so most steps do not scan the training data, and each pass scores several steps ahead.
    """
    if not start.effects or "genre" in start.effects:
        raise ValueError(
            f"The penalties of the effects {start.effects} cannot be searched"
        )
    error_surface = _ErrorSurface(train, test, genres)
    current, history = start, []
    while True:
        errors = error_surface.around(current)
        history.append((current, errors[current]))
        if errors[current] is None:
            return history
        best = min(
            errors,
            key=lambda recipe: (errors[recipe], *reversed(recipe.columns.values())),
        )
        if errors[current] - errors[best] <= min_gain:
            return history
        current = best


def _get_neighbourhood(centre: Recipe, radius: int) -> list[Recipe]:
    """Return the recipes within ``radius`` unit steps of ``centre``, including ``centre``."""
    offsets = itertools.product(
        range(-radius, radius + 1), repeat=len(centre.penalties)
    )
    points = (
        tuple(
            penalty + delta
            for penalty, delta in zip(centre.penalties, offset, strict=True)
        )
        for offset in offsets
        if sum(map(abs, offset)) <= radius
    )
    return [
        replace(centre, penalties=point)
        for point in points
        if min(point, default=0) >= 0
    ]
