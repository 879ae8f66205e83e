"""Declarative recipes and dataset specs, and the entry point that publishes them."""

from vitrine.plans import steps

__all__ = ["steps"]
