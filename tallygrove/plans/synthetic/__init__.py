"""Seeded synthetic tables."""

from tallygrove.plans.synthetic.stand_ins import (
    generate_table,
    synth_couples,
    synth_factor_scores,
    synth_social,
    synth_trait,
)

__all__ = [
    "generate_table",
    "synth_couples",
    "synth_factor_scores",
    "synth_social",
    "synth_trait",
]
