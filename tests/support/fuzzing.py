"""Mutation-based JSON fuzzing helpers and a strict reference parser."""

import json
import random
from collections.abc import Sequence
from typing import Any

_NOISE = ["", "", *'""\\\\,,:[]{} \t\n\'0-.eq', "null", "NaN", "\\u0022", "\x00"]


def mutate_seeds(seeds: Sequence[str], count: int, rng: random.Random) -> list[str]:
    """Return ``count`` copies of random seeds, each with one to three deletions, replacements or insertions."""
    mutated_texts = []
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(_NOISE)
                + text[position + rng.randint(0, 1) :]
            )
        mutated_texts.append(text)
    return mutated_texts


def strict_loads(text: str) -> Any:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.loads(text, parse_constant=reject_constant)
