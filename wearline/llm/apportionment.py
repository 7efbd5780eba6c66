"""Budget allocation across a small number of parties: capped proportional shares and integer apportionment."""

import heapq
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[int]
) -> list[float]:
    """Split `total` by weight, redistributing any excess over a party's cap proportionally among the others."""
    parties = [party for party, weight in enumerate(weights) if weight > 0]
    exact_weights = [Fraction(weight) for weight in weights]
    remaining = Fraction(total)
    remaining_weight = sum(exact_weights[party] for party in parties)
    shares = [0.0] * len(weights)
    for party in sorted(parties, key=lambda party: caps[party] / exact_weights[party]):
        share = min(remaining * exact_weights[party] / remaining_weight, caps[party])
        shares[party], remaining, remaining_weight = (
            float(share),
            remaining - share,
            remaining_weight - exact_weights[party],
        )
    return shares


def allocate_sainte_lague(votes: Sequence[float], n_seats: int) -> list[int]:
    """Assign each seat to the party with the highest quotient votes / (2 * seats + 1), breaking ties by lowest index.

    Increasing `n_seats` never reduces a party's allocation. Each party is guaranteed its share of
    `n_seats - len(votes)`, rounded down, so allocation starts there and the running time is independent of `n_seats`.
    """
    if not (total := sum(votes)):
        return [0] * len(votes)
    seats = [int(vote / total * max(n_seats - len(votes), 0)) for vote in votes]

    def make_heap_entry(party: int) -> tuple[float, int]:
        return -votes[party] / (2 * seats[party] + 1), party

    heap = sorted(map(make_heap_entry, range(len(votes))))
    for _ in range(n_seats - sum(seats)):
        _, winner = heap[0]
        seats[winner] += 1
        heapq.heapreplace(heap, make_heap_entry(winner))
    return seats
