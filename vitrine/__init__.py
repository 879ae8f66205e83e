"""Clean, validate and publish natural history collection records with Spark."""

from vitrine.plans.publish import DatasetError, Publication, publish
from vitrine.plans.recipe import Recipe, SpecError, step
from vitrine.plans.registry import register_step
from vitrine.session import build_session
from vitrine.sinks.connections import Credentials

__all__ = [
    "Credentials",
    "DatasetError",
    "Publication",
    "Recipe",
    "SpecError",
    "build_session",
    "publish",
    "register_step",
    "step",
]
