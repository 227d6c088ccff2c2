"""Text similarity criteria and per-task limits for pairwise comparison."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import ceil, greatest, least

from threadmill.llm.banding import Banding
from threadmill.llm.tokens import Ngrams


@dataclass(frozen=True)
class Similarity(ABC):
    """Base class for matching texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    LSH bands and rows are chosen, within ``max_hashes``, to find a pair exactly at the threshold with probability
    ``recall``; more similar pairs have higher recall. ``block_texts`` and ``block_bytes`` limit each of the two blocks
    in a comparison tile and do not affect recall.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_texts: int = 512
    block_bytes: int = 2 << 20

    @property
    def banding(self) -> Banding:
        return Banding.sharpest(self.threshold, self.recall, self.max_hashes)

    def blocks(self, num_texts: Column, total_bytes: Column) -> Column:
        """Return the number of blocks needed for ``num_texts`` texts with a combined size of ``total_bytes``."""
        return least(
            ceil(
                greatest(num_texts / self.block_texts, total_bytes / self.block_bytes)
            ),
            num_texts,
        )

    @abstractmethod
    def shingles(self, texts: Sequence[bytes]) -> Ngrams:
        """Return all shingles of ``texts``."""
