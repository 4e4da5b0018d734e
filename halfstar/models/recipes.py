"""Bias model configurations: the effects, their fitting order and their regularization penalties.

A model starts from the global mean rating. Each effect is then the residual of the previous
effects, summed over a group and divided by the group's row count plus a penalty::

    b_i   = sum(rating - mu) / (n + l_i)                        per movie
    b_u   = sum(rating - mu - b_i) / (n + l_u)                  per user
    b_g   = sum((rating - mu - b_i - b_u) / k) / (n + l_g)      per genre
    b_g_u = sum((rating - mu - b_i - b_u) / k) / (n + l_g_u)    per user and genre

A rating counts as one row in each of its movie's k genres. A prediction sums the effects of all
those genres without dividing by k.
"""

import itertools
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

PENALTY_COLUMNS = {"movie": "l_i", "user": "l_u", "genre": "l_g", "user_genre": "l_g_u"}

# Overrides keyed by effect: a single penalty or candidate values. Omitted effects use the default.
Penalties = Mapping[str, float] | None
Grid = Mapping[str, Sequence[float]] | None

EFFECT_ORDERS = (
    (),
    ("movie",),
    ("user",),
    ("movie", "user"),
    ("user", "movie"),
    ("movie", "user", "genre"),
    ("movie", "user", "user_genre"),
)


@dataclass(frozen=True)
class Recipe:
    """Effects in fitting order, their penalties, and whether to clamp to the rating scale."""

    effects: tuple[str, ...]
    penalties: tuple[float, ...]
    clamped: bool = True

    def __post_init__(self) -> None:
        if self.effects not in EFFECT_ORDERS:
            raise ValueError(
                f"Effects must be one of {EFFECT_ORDERS}, not {self.effects}"
            )
        if len(self.penalties) != len(self.effects):
            raise ValueError(
                f"Each of {self.effects} needs one penalty, got {self.penalties}"
            )
        if not all(0 <= penalty < math.inf for penalty in self.penalties):
            raise ValueError(
                f"Penalties must be finite and not negative, got {self.penalties}"
            )

    @classmethod
    def of(cls, *, clamped: bool = True, **penalties: float) -> "Recipe":
        """Create a recipe from keywords given in fitting order: ``Recipe.of(movie=4, user=5)``."""
        return cls(tuple(penalties), tuple(map(float, penalties.values())), clamped)

    def as_keywords(self) -> dict[str, float | bool]:
        """Return the keyword arguments that recreate this recipe with :meth:`of`."""
        return {**self.by_effect, "clamped": self.clamped}

    def with_penalties(self, penalties: Penalties) -> "Recipe":
        """Return a copy of this recipe with the given penalties overridden."""
        if unknown := set(penalties or {}) - set(self.effects):
            raise ValueError(
                f"The effects are {self.effects}, without {sorted(unknown)}"
            )
        return Recipe.of(**{**self.as_keywords(), **(penalties or {})})

    @property
    def user_first(self) -> bool:
        """Whether the user effect is fitted first."""
        return self.effects[:1] == ("user",)

    @property
    def uses_genres(self) -> bool:
        """Whether the recipe includes a shared or per-user genre effect."""
        return len(self.effects) > 2

    @property
    def by_effect(self) -> dict[str, float]:
        """The penalties keyed by effect, in fitting order."""
        return dict(zip(self.effects, self.penalties, strict=True))

    @property
    def columns(self) -> dict[str, float]:
        """The penalties keyed by score table column name."""
        penalties = self.by_effect
        return {
            col: penalties[key]
            for key, col in PENALTY_COLUMNS.items()
            if key in penalties
        }


def get_penalty_columns(columns: Iterable[str]) -> list[str]:
    """Return the penalty columns present in ``columns``, in score table order."""
    present = set(columns)
    return [name for name in PENALTY_COLUMNS.values() if name in present]


def penalty_grid(*, clamped: bool = True, **ranges: Iterable[float]) -> list[Recipe]:
    """Build one recipe per penalty combination: ``penalty_grid(movie=[3, 5], user=[6, 10])``."""
    return [
        Recipe.of(clamped=clamped, **dict(zip(ranges, penalties, strict=True)))
        for penalties in itertools.product(*ranges.values())
    ]


def override_grid_ranges(recipes: Sequence[Recipe], grid: Grid) -> list[Recipe]:
    """Rebuild a penalty grid, overriding the ranges of the effects in ``grid``."""
    base_recipe = recipes[0]
    ranges = {
        e: dict.fromkeys(r.by_effect[e] for r in recipes) for e in base_recipe.effects
    }
    ranges.update(grid or {})
    return [
        base_recipe.with_penalties(dict(zip(ranges, penalties, strict=True)))
        for penalties in dict.fromkeys(itertools.product(*ranges.values()))
    ]


# Models in order of increasing complexity, with their default penalties.
MODEL_SERIES = {
    "global_mean": Recipe.of(clamped=False),
    "movie": Recipe.of(movie=5, clamped=False),
    "user": Recipe.of(user=5, clamped=False),
    "movie_user": Recipe.of(movie=2, user=5, clamped=False),
    "movie_user_clamped": Recipe.of(movie=4, user=5),
    "user_movie": Recipe.of(user=4, movie=4),
    "genre": Recipe.of(movie=5, user=5, genre=5),
    "user_genre": Recipe.of(movie=5, user=10, user_genre=3),
}
BASELINE = MODEL_SERIES["movie_user_clamped"]
FINAL = MODEL_SERIES["user_genre"]

# Search grid for the final model's penalties, and the RMSE the model must stay below.
FINAL_GRID = penalty_grid(movie=[3, 5, 7], user=[6, 10, 14], user_genre=[1, 3, 5])
TARGET_RMSE = 0.8649

# Hyperparameter grid for each regularized model.
TUNING_GRIDS = {
    "movie": penalty_grid(movie=range(11), clamped=False),
    "user": penalty_grid(user=range(21), clamped=False),
    "movie_user": penalty_grid(movie=range(3, 8), user=range(3, 8)),
    "user_movie": penalty_grid(user=range(1, 29, 3), movie=range(1, 5)),
    "genre": penalty_grid(movie=[3, 5, 7], user=[3, 5, 7], genre=[3, 5, 7]),
    "user_genre": FINAL_GRID,
}
