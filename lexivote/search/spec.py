"""Search parameters and ranking rules shared by all execution strategies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lexivote.functions.scalars import SCORE_DECIMALS, rounded_sort_key
from lexivote.plans.ranking import top_n_per_group


@dataclass(frozen=True)
class SearchSpec:
    """A search for the ``k`` *target* vectors with the highest dot product per *probe* vector.

    Every execution strategy returns the same exact rows: the probe's key, the target's non-vector
    columns, ``score``, and a 1-based ``rank``.

    Attributes:
        probe_key: the column that identifies a probe.
        target_key: the column that identifies a target; ties go to the lowest key.
        k: the maximum number of matches per probe.
        decimals: the number of decimal places to which scores are rounded for ranking.
        positive_only: exclude scores of 0 or less, instead of padding the results with them.
        skip_self: exclude the target with the same key as the probe.
    """

    probe_key: str
    target_key: str = "doc_id"
    k: int = 10
    decimals: int = SCORE_DECIMALS
    positive_only: bool = True
    skip_self: bool = False

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError(f"k must be at least 1: {self.k}")
        if self.probe_key == self.target_key:
            raise ValueError(
                f"probes and targets need different key names: {self.probe_key}"
            )

    def eligible(self, pairs: DataFrame) -> DataFrame:
        """Filter out self-matches if ``skip_self`` is set."""
        if self.skip_self:
            return pairs.where(col(self.probe_key) != col(self.target_key))
        return pairs

    def best(self, scored: DataFrame) -> DataFrame:
        """Rank scored candidates and keep the top ``k`` per probe."""
        order = [rounded_sort_key("score", self.decimals).desc(), self.target_key]
        return top_n_per_group(self.eligible(scored), [self.probe_key], order, self.k)
