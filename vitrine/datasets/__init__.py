"""Declarative specs of the museum's datasets for `vitrine.publish`."""

from vitrine.datasets import cryptogams, fossils, herbarium, zoology

COLLECTIONS = (
    *cryptogams.DATASETS,
    *herbarium.DATASETS,
    *fossils.DATASETS,
    *zoology.DATASETS,
)
