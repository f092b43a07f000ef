"""LSH banding of MinHash signatures (Broder, "On the resemblance and containment of documents", 1997)."""

from dataclasses import dataclass

import numpy as np

from watchfloor.llm.arrays import Ragged, combine_hashes


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets collide if all ``rows`` MinHash values match in any of the ``bands`` bands."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Return the banding that achieves at least ``recall`` at ``similarity`` with the fewest false positives."""
        candidates = (
            cls(bands, rows)
            for rows in range(1, max_hashes + 1)
            for bands in range(1, max_hashes // rows + 1)
        )
        feasible = [
            candidate
            for candidate in candidates
            if candidate.collision_chance(similarity) >= recall
        ]
        if not feasible:
            raise ValueError(
                f"{max_hashes} hashes cannot give a recall of {recall} at a similarity of {similarity}"
            )
        lower_similarities = np.linspace(0, similarity, 100)
        return min(
            feasible,
            key=lambda candidate: candidate.collision_chance(lower_similarities).sum(),
        )

    def collision_chance(self, similarity: float | np.ndarray) -> float | np.ndarray:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, sets: Ragged) -> np.ndarray:
        """Return one row of 64-bit band keys per set of hashes. Every set must be non-empty."""
        multipliers = np.random.PCG64(0).random_raw(
            (self.bands, self.rows)
        ) | np.uint64(1)
        keys = np.zeros((len(sets), self.bands), np.uint64)
        for band, row in np.ndindex(multipliers.shape):
            min_hashes = np.minimum.reduceat(
                sets.values * multipliers[band, row], sets.offsets[:-1]
            )
            keys[:, band] = combine_hashes(keys[:, band], min_hashes)
        return keys
