"""Analytics for star ratings on Spark: load, profile, split, fit, tune, evaluate and serve."""

from halfstar.models.bias import BiasModel, fit
from halfstar.models.cross_validation import choose_penalties, cross_validate
from halfstar.models.recipes import Recipe, penalty_grid
from halfstar.models.store import load_model, save_model
from halfstar.models.tuning import mark_best, score_recipes
from halfstar.operators.catalogue import movie_genres
from halfstar.operators.metrics import rmse
from halfstar.session import build_session

__all__ = [
    "BiasModel",
    "Recipe",
    "build_session",
    "choose_penalties",
    "cross_validate",
    "fit",
    "load_model",
    "mark_best",
    "movie_genres",
    "penalty_grid",
    "rmse",
    "save_model",
    "score_recipes",
]
