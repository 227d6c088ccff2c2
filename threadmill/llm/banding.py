"""MinHash LSH banding parameters: the number of bands and the rows per band."""

import math
from typing import NamedTuple


class Banding(NamedTuple):
    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def with_rows(cls, rows: int, threshold: float, recall: float) -> "Banding":
        """Return the banding with the fewest bands that achieves ``recall`` at the similarity ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        return cls(
            (
                1
                if threshold == 1
                else math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
            ),
            rows,
        )

    @classmethod
    def sharpest(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the banding with the fewest false positives that achieves ``recall`` within ``max_hashes``."""
        best = None
        while (
            math.prod(
                candidate := cls.with_rows(
                    best.rows + 1 if best else 1, threshold, recall
                )
            )
            <= max_hashes
        ):
            best = candidate
        if best is None:
            raise ValueError(
                f"{max_hashes} hashes cannot give a recall of {recall} at a similarity of {threshold}"
            )
        return best
