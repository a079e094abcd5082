"""Budget apportionment across weighted sources, using exact arithmetic."""

import heapq
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    budget: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate the budget in proportion to the weights, redistributing any excess over a cap.

    If the budget exceeds the combined caps of sources with non-zero weight, the remainder is
    left unallocated.
    """
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    weighted_sources = [source for source, weight in enumerate(weights) if weight]
    for source in sorted(
        weighted_sources, key=lambda source: caps[source] / weights[source]
    ):
        shares[source] = min(
            Fraction(caps[source]), budget * weights[source] / remaining_weight
        )
        budget -= shares[source]
        remaining_weight -= weights[source]
    return shares


def sainte_lague(
    votes: Sequence[Fraction], seats: int, caps: Sequence[int]
) -> list[int]:
    """Apportion seats using the Sainte-Laguë method with per-party caps.

    Each seat goes to the highest quotient ``votes / (2 * seats won + 1)``, with ties broken by
    input order. Parties at their cap are skipped, and seats with no eligible party stay
    unallocated. Increasing ``seats`` never reduces a party's allocation. Runtime depends on the
    number of parties rather than seats: all quotients above a divisor that cannot over-allocate
    are awarded in one step.
    """
    total_votes = sum(votes)
    if not total_votes:
        return [0] * len(votes)
    seats_per_vote = max(seats - Fraction(len(votes), 2), Fraction(0)) / total_votes
    seats_won = [
        min(cap, int(vote * seats_per_vote + Fraction(1, 2)))
        for vote, cap in zip(votes, caps)
    ]

    quotient_heap: list[tuple[Fraction, int]] = []

    def push_next_quotient(party: int) -> None:
        if votes[party] and seats_won[party] < caps[party]:
            heapq.heappush(
                quotient_heap,
                (-Fraction(votes[party], 2 * seats_won[party] + 1), party),
            )

    for party in range(len(votes)):
        push_next_quotient(party)
    remaining_seats = seats - sum(seats_won)
    while remaining_seats and quotient_heap:
        _, party = heapq.heappop(quotient_heap)
        seats_won[party] += 1
        remaining_seats -= 1
        push_next_quotient(party)
    return seats_won
