"""Search entry points that choose a strategy from the measured size of the inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lexivote.plans.lineage import materialize
from lexivote.search.blocks import broadcast_matches, count_vectors_and_entries
from lexivote.search.corpus import match_corpus
from lexivote.search.shortlists import SHORTLIST_LENGTH, shortlist_matches
from lexivote.search.spec import SearchSpec

# Probes are broadcast only within both limits; the entries then take at most 24 MB.
MAX_BROADCAST_PROBES = 30_000
MAX_BROADCAST_ENTRIES = 2_000_000


def fit_broadcast(n_rows: int, n_entries: int) -> bool:
    """Return whether the probe and entry counts are within the broadcast limits."""
    return n_rows <= MAX_BROADCAST_PROBES and n_entries <= MAX_BROADCAST_ENTRIES


def match_batch(probes: DataFrame, targets: DataFrame, search: SearchSpec) -> DataFrame:
    """Match arbitrary vectors, by broadcast if the probes are small enough, otherwise in tiles."""
    probes = materialize(probes)
    n_rows, n_entries = count_vectors_and_entries(probes)
    if fit_broadcast(n_rows, n_entries):
        return broadcast_matches(
            probes, targets if n_rows else targets.limit(0), search
        )
    return match_corpus(probes, materialize(targets), search)


def match_query_log(
    probes: DataFrame,
    targets: DataFrame,
    search: SearchSpec,
    length: int = SHORTLIST_LENGTH,
    shortlists: DataFrame | None = None,
) -> DataFrame:
    """Match a large number of short texts. Both inputs should be materialized.

    Shortlists resolve most texts; the rest fall back to a full search, so results stay exact.
    """
    resolved_matches, unresolved_probes = shortlist_matches(
        probes, targets, search, length, shortlists
    )
    return resolved_matches.unionByName(match_batch(unresolved_probes, targets, search))


def match_texts(probes: DataFrame, targets: DataFrame, search: SearchSpec) -> DataFrame:
    """Match TF-IDF text vectors, by broadcast if they are small enough, otherwise by shortlists."""
    probes = materialize(probes)
    if fit_broadcast(*count_vectors_and_entries(probes)):
        return broadcast_matches(probes, targets, search)
    return match_query_log(probes, materialize(targets), search)
