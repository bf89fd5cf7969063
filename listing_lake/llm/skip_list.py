"""An indexable skip list (Pugh, 1990) over text units, with vectorised lookup by rank."""

from typing import NamedTuple

import numpy as np

# Probability that a node is promoted to the next level.
PROMOTION_PROBABILITY = 1 / 8


class SkipLevel(NamedTuple):
    """Each node's distance to the next in ``units`` and ``chars``, and its index ``down`` in the level below."""

    units: np.ndarray
    chars: np.ndarray
    down: np.ndarray


class SkipList:
    """A skip list over text units with the given ``lengths`` in code points.

    The choice of promoted nodes affects only how many steps a search takes, never its result.
    """

    def __init__(self, lengths: np.ndarray):
        # Append an empty sentinel unit. No search advances past it, so indices stay in bounds on every level.
        chars = np.append(lengths, 0).astype(np.int64, copy=False)
        self.lanes = [SkipLevel(np.ones_like(chars), chars, np.arange(len(chars)))]
        rng = np.random.default_rng(0)
        while (count := len(self.lanes[-1].units)) * PROMOTION_PROBABILITY > 1:
            promoted = np.cumsum(
                rng.geometric(
                    PROMOTION_PROBABILITY, int(2 * count * PROMOTION_PROBABILITY)
                )
            )
            down = np.append(0, promoted[promoted < count])
            lower_level = self.lanes[-1]
            self.lanes.append(
                SkipLevel(
                    np.add.reduceat(lower_level.units, down),
                    np.add.reduceat(lower_level.chars, down),
                    down,
                )
            )

    def chars_before(self, ranks: np.ndarray) -> np.ndarray:
        """Return the number of code points in the first ``k`` units for each rank ``k``, from 0 to the unit count."""
        node, units, chars = np.zeros((3, len(ranks)), np.int64)
        for level in reversed(self.lanes):
            active = np.arange(len(ranks))
            while len(
                active := active[
                    units[active] + level.units[node[active]] <= ranks[active]
                ]
            ):
                units[active] += level.units[node[active]]
                chars[active] += level.chars[node[active]]
                node[active] += 1
            node = level.down[node]
        return chars
