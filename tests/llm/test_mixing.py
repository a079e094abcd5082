"""Test apportionment against iterative references and source mixing against token targets."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from milepost.llm.apportionment import allocate_capped_shares, sainte_lague
from milepost.llm.mixing import MixSettings, mix_sources, build_mixed_corpus
from milepost.llm.queries import source_mix
from milepost.session import BROADCAST_ROWS
from tests.building import make_df
from tests.comparing import collect_records, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

WEIGHT_CAP_PAIRS = st.lists(
    st.tuples(st.integers(0, 30), st.integers(0, 40)), max_size=6
)


def reference_capped_allocation(budget, weights, caps):
    """Allocate the budget by weight, redistributing the excess until no share exceeds its cap."""
    capped = set()
    while True:
        uncapped_weight = sum(
            weight for n, weight in enumerate(weights) if n not in capped
        )
        unit_share = Fraction(
            budget - sum(caps[n] for n in capped), uncapped_weight or 1
        )
        shares = [
            caps[n] if n in capped else unit_share * weight
            for n, weight in enumerate(weights)
        ]
        over_cap = {n for n, share in enumerate(shares) if share > caps[n]}
        if not over_cap:
            return shares
        capped |= over_cap


@given(WEIGHT_CAP_PAIRS, st.integers(0, 120))
def test_sainte_lague_allocates_seats_by_highest_quotient(parties, seats):
    votes = [Fraction(vote) for vote, _ in parties]
    caps = [cap for _, cap in parties]
    quotients = sorted(
        (-vote / (2 * seat + 1), party)
        for party, vote in enumerate(votes)
        for seat in range(caps[party] if vote else 0)
    )
    expected_seats = Counter(party for _, party in quotients[:seats])
    assert sainte_lague(votes, seats, caps) == [
        expected_seats[party] for party in range(len(votes))
    ]


def test_sainte_lague_scales_to_large_seat_counts():
    assert sainte_lague([Fraction(5), Fraction(3)], 8 * 10**12, [10**15] * 2) == [
        5e12,
        3e12,
    ]


@given(WEIGHT_CAP_PAIRS, st.integers(0, 150))
def test_excess_is_redistributed_until_no_source_exceeds_its_cap(sources, budget):
    weights = [Fraction(weight) for weight, _ in sources]
    caps = [cap for _, cap in sources]
    assert allocate_capped_shares(
        Fraction(budget), weights, caps
    ) == reference_capped_allocation(budget, weights, caps)


@pytest.fixture
def corpus(spark):
    sources = ["web"] * 40 + ["books"] * 12 + [None] * 2
    return documents(
        spark,
        [(n, generate_text(n, 5 + n), "ka", name) for n, name in enumerate(sources)],
    )


SMALL_BLOCKS = MixSettings(
    {"web": 1, "books": 2, None: 1}, block_tokens=16, min_blocks=1, shards=3
)


def test_every_shard_gets_whole_blocks_in_the_same_proportions(corpus):
    block_sizes = Counter()
    shard_blocks = defaultdict(set)
    targets = {}
    for row in collect_records(mix_sources(corpus, SMALL_BLOCKS)):
        targets[row["source"]] = row["target"]
        assert row["taken"] == sum(
            span["end"] - span["start"] for span in row["pieces"]
        )
        for span in row["pieces"]:
            block_sizes[row["source"], span["block"]] += span["end"] - span["start"]
            shard_blocks[row["source"], span["shard"]].add(span["block"])
    assert targets == {None: 345, "web": 452, "books": 904}
    last_block_sizes = {
        source: block_sizes.pop((source, target // 16))
        for source, target in targets.items()
    }
    assert last_block_sizes == {
        source: target % 16 for source, target in targets.items()
    }
    assert set(block_sizes.values()) == {16}
    assert len(shard_blocks) == 9
    for (source, _), block_ids in shard_blocks.items():
        assert len(block_ids) == pytest.approx(targets[source] / 16 / 3, abs=1.5)


def test_skewed_sources_meet_targets_at_full_block_size(spark):
    sizes = [("hot", 1_000_000)] * 40 + [("small", 1_300), ("tiny", 600), ("speck", 7)]
    rows = [(n, *row) for n, row in enumerate(sizes)]
    docs = make_df(spark, rows, "doc_id long, source string, words long")
    mixed = mix_sources(
        docs, MixSettings(lambda sources: [1] * len(sources)), docs["words"]
    )
    tokens_by_source, max_span_length = Counter(), 0
    for row in collect_records(mixed):
        tokens_by_source[row["source"]] += row["taken"]
        max_span_length = max(
            [max_span_length, *(span["end"] - span["start"] for span in row["pieces"])]
        )
    assert max_span_length == 2_048
    assert dict(tokens_by_source) == {
        "hot": 39_996_186,
        "small": 3_900,
        "tiny": 1_800,
        "speck": 21,
    }


def test_mix_depends_on_seed_but_not_partitioning(corpus, setting):
    def get_sampled_counts(docs, seed):
        mix_settings = MixSettings(
            SMALL_BLOCKS.weights, block_tokens=16, min_blocks=1, seed=seed
        )
        return values(mix_sources(docs, mix_settings), "doc_id", "taken")

    baseline = get_sampled_counts(corpus, 1)
    assert baseline != get_sampled_counts(corpus, 2)
    setting("spark.sql.shuffle.partitions", 17)
    assert baseline == get_sampled_counts(corpus.repartition(5), 1)


def test_mixed_corpus_contains_exactly_the_sampled_words(corpus):
    word_counts = Counter()
    for doc_id, text in values(
        build_mixed_corpus(corpus, SMALL_BLOCKS), "doc_id", "text"
    ):
        assert not Counter(text.split()) - Counter(
            generate_text(doc_id, 5 + doc_id).split()
        )
        word_counts[doc_id] += len(text.split())
    assert word_counts == Counter(
        dict(values(mix_sources(corpus, SMALL_BLOCKS), "doc_id", "taken"))
    )


def test_mixing_handles_edge_case_rows(spark):
    long_text = " \n" + "word\t" * 100_000
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, "c d e"),
        (3, "c d e"),
        (4, long_text, None, "s"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "draw", "offset", "SIZE")
    mix_settings = MixSettings({None: 8, "s": 100_000}, block_tokens=4)
    mixed = collect_records(mix_sources(docs, mix_settings))
    assert sorted(row["taken"] for row in mixed) == [0, 0, 2, 3, 3, 100_000]
    assert_conflicting_columns_preserved(mixed, "draw", "offset")
    sampled = collect_records(build_mixed_corpus(docs, mix_settings))
    assert sorted(row["text"] for row in sampled) == [
        long_text,
        "a b",
        "c d e",
        "c d e",
    ]
    assert_conflicting_columns_preserved(sampled, "SIZE")
    assert mix_sources(docs.limit(0), mix_settings).isEmpty()
    assert values(mix_sources(docs.filter("doc_id < 3"), mix_settings), "taken") == [
        (0,),
        (0,),
    ]


def test_rejects_negative_weights_and_too_many_sources(corpus, setting):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(corpus, MixSettings({"web": -1}))
    setting(BROADCAST_ROWS, 2)
    with pytest.raises(ValueError, match="too many sources"):
        mix_sources(corpus, SMALL_BLOCKS)


def test_stored_corpus_mix_meets_targets(spark, small_dir):
    rows = collect_records(source_mix(spark, small_dir))
    sources = sorted({row["source"] for row in rows})
    by_source = [[row for row in rows if row["source"] == source] for source in sources]
    sizes = [sum(row["size"] for row in source_rows) for source_rows in by_source]
    weights = [(5, 2, 1)[n % 3] for n in range(len(sources))]
    targets = reference_capped_allocation(
        sum(sizes), weights, [3 * size for size in sizes]
    )
    for source_rows, size, target in zip(by_source, sizes, targets):
        assert {(row["source_size"], row["target"]) for row in source_rows} == {
            (size, float(target))
        }
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            target, rel=0.005
        )
        assert all(row["taken"] <= 3 * row["size"] for row in source_rows)
