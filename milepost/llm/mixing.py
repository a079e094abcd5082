"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size token blocks.

Each source's documents are concatenated in a seeded order, once per allowed epoch, and the
resulting token stream is split into blocks. Blocks are apportioned according to the source targets
and assigned to shards in allocation order, so every shard has a whole number of blocks per source
and the same mix. Source quotas are exact token counts, so a source's last block may be partial.

A quota is filled from the start of the stream: complete epochs first, then whole documents from the
next epoch. Only the document at the quota boundary can be truncated, and repetition counts differ
by at most one between tokens of the same source.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.llm.apportionment import allocate_capped_shares, sainte_lague
from milepost.llm.columns import keep_word_ranges, unpack_row, pack_row, word_count
from milepost.operators.joins import collect_if_small, join_lookup
from milepost.session import BROADCAST_ROWS, get_shuffle_partitions
from milepost.storage.scratch import pin

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

WHITE_SPACE = r"\x20\x09-\x0D"

_QUOTAS_SCHEMA = (
    "source struct<name: string>, source_size long, target double, quota long, "
    "shard_ends array<long>"
)


@dataclass(frozen=True)
class MixSettings:
    """Configuration for source mixing.

    ``weights`` maps sources to weights (0 if absent), or is a function that takes all sources,
    sorted by code point with null last, and returns their weights. The mix has ``budget`` times the
    corpus's tokens and uses no token more than ``max_epochs`` times. If ``block_tokens`` would give
    fewer than ``min_blocks`` blocks, the block size is reduced to keep shards evenly mixed. Block
    size affects only shard assignment, not which tokens are selected.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 2048
    min_blocks: int = 16_384
    shards: int = 8
    seed: int = 0

    def weights_of(self, sources: Sequence[str | None]) -> list[Fraction]:
        """Return the weight of each source."""
        spec = self.weights
        weights = (
            spec(sources) if callable(spec) else [spec.get(name, 0) for name in sources]
        )
        if any(weight < 0 for weight in weights):
            raise ValueError("weights must not be negative")
        return [Fraction(weight) for weight in weights]


def mix_sources(
    docs: DataFrame, settings: MixSettings, size: Column | None = None
) -> DataFrame:
    """Select each document's token spans for the mix, using ``doc_id``, ``source`` and its size.

    ``size`` is the row's token count and defaults to the word count of ``text``. Adds ``size``, the
    source's ``source_size`` and ``target``, ``taken`` (tokens selected, including repeats) and
    ``pieces`` (the selected spans: ``epoch``, ``shard``, ``block``, ``start`` and ``end``).

    A null source is treated as a separate source. Null and empty texts have size 0 and no spans; a
    long text covers multiple blocks. Rows with null ids and duplicate rows are ordinary documents,
    and apportionment ties go to the earlier source. Empty input returns an empty result. The result
    is deterministic for given rows and seed. Weights are computed per source on the driver, so
    ``ValueError`` is raised if the number of sources exceeds the lookup table row limit.
    """
    spark = docs.sparkSession
    size = _word_count("text") if size is None else size
    shuffle_key = F.xxhash64(F.lit(settings.seed), "doc_id")
    # "stretch" is a hash-range bucket. Bucketing parallelises large sources; the number of buckets
    # does not affect the result.
    bucket_bits = (4 * get_shuffle_partitions(spark)).bit_length()
    bucketed_docs = docs.select(
        pack_row(),
        F.struct(F.col("source").cast("string").alias("name")).alias("source"),
        F.greatest(size, F.lit(0)).cast("long").alias("size"),
        shuffle_key.alias("draw"),
        F.shiftright(shuffle_key, 64 - bucket_bits).alias("stretch"),
    )
    bucket_sizes = pin(
        bucketed_docs.groupBy("source", "stretch").agg(F.sum("size").alias("tokens"))
    )
    quotas = _compute_quotas(spark, _collect_source_sizes(bucket_sizes), settings)
    with_quotas = join_lookup(
        _with_token_offsets(bucketed_docs, bucket_sizes),
        quotas,
        ["source"],
        spread_by=["draw"],
    )
    mixed = with_quotas.withColumn("pieces", _compute_selected_spans(settings))
    mixed = mixed.withColumn("taken", _sum_span_lengths(F.col("pieces")))
    return unpack_row(mixed, "size", "source_size", "target", "taken", "pieces")


def build_mixed_corpus(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the mixed corpus, with each row repeated once per epoch that selects any of its words.

    Texts are unchanged, except that at most one row per source is truncated to fit the quota.
    """
    mixed = mix_sources(
        docs.select(pack_row(), "doc_id", "source"), settings, _word_count("row.text")
    )
    exploded = mixed.withColumn("epoch", F.explode(F.array_distinct("pieces.epoch")))
    text = F.col("row.text")
    spans = F.filter("pieces", lambda span: span.epoch == F.col("epoch"))
    is_fully_selected = _sum_span_lengths(spans) == F.col("size")
    selected_text = F.when(is_fully_selected, text).otherwise(
        keep_word_ranges(text, WHITE_SPACE, spans)
    )
    return unpack_row(
        exploded.withColumn("row", F.col("row").withField("text", selected_text))
    )


def _word_count(text_col: str) -> Column:
    return word_count(F.col(text_col), WHITE_SPACE)


def _sum_span_lengths(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def _collect_source_sizes(bucket_sizes: DataFrame) -> dict[str | None, int]:
    sizes = collect_if_small(bucket_sizes.groupBy("source.name").agg(F.sum("tokens")))
    if sizes is None:
        raise ValueError(
            f"too many sources to weigh: group them, or raise {BROADCAST_ROWS}"
        )
    return dict(sorted(sizes, key=lambda row: (row.name is None, row.name)))


def _compute_quotas(
    spark: SparkSession, sizes: dict[str | None, int], settings: MixSettings
) -> DataFrame:
    """Compute each source's token ``quota`` and its cumulative block count by shard."""
    limits = [settings.max_epochs * size for size in sizes.values()]
    budget = Fraction(settings.budget) * sum(sizes.values())
    targets = allocate_capped_shares(budget, settings.weights_of(list(sizes)), limits)
    quotas = sainte_lague(targets, round(sum(targets)), limits)
    block_size = max(1, min(settings.block_tokens, sum(targets) // settings.min_blocks))
    block_counts = [(quota + block_size - 1) // block_size for quota in quotas]
    shard_boundaries = [
        sum(block_counts) * (shard + 1) // settings.shards
        for shard in range(settings.shards)
    ]
    allocations = [
        sainte_lague(targets, boundary, block_counts) for boundary in shard_boundaries
    ]

    rows = [
        ((source,), sizes[source], float(target), quota, shard_ends)
        for source, target, quota, shard_ends in zip(
            sizes, targets, quotas, zip(*allocations)
        )
    ]
    schema = to_arrow_schema(StructType.fromDDL(_QUOTAS_SCHEMA))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumn("block_tokens", F.lit(block_size))


def _with_token_offsets(bucketed_docs: DataFrame, bucket_sizes: DataFrame) -> DataFrame:
    """Add ``offset``, the number of tokens before each document in its source's seeded order."""
    source_window = Window.partitionBy("source").orderBy("stretch")
    bucket_offsets = bucket_sizes.select(
        "source",
        "stretch",
        (F.sum("tokens").over(source_window) - F.col("tokens")).alias("start"),
    )
    bucket_window = Window.partitionBy("source", "stretch").orderBy("draw", "size")
    running_total = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed_docs.join(bucket_offsets, ["source", "stretch"]).withColumn(
        "offset", F.col("start") + running_total - F.col("size")
    )


def _compute_selected_spans(settings: MixSettings) -> Column:
    """Return the token spans where a document overlaps the blocks of its source's quota."""
    size = F.col("size")
    block_size = F.col("block_tokens")
    quota = F.col("quota")

    def get_start_offset(epoch: Column) -> Column:
        return F.col("offset") + epoch * F.col("source_size")

    def build_epoch_spans(epoch: Column) -> Column:
        start = get_start_offset(epoch)
        n_selected = F.least(size, quota - start)

        def build_span(block: Column) -> Column:
            return F.struct(
                epoch.alias("epoch"),
                F.size(F.filter("shard_ends", lambda end: end <= block)).alias("shard"),
                block.alias("block"),
                F.greatest(block * block_size - start, F.lit(0)).alias("start"),
                F.least((block + 1) * block_size - start, n_selected).alias("end"),
            )

        block_range = [
            F.call_function("div", offset, block_size)
            for offset in (start, start + n_selected - 1)
        ]
        return F.transform(F.sequence(*block_range), build_span)

    epochs = F.lit(list(range(settings.max_epochs)))
    selected_epochs = F.filter(
        epochs, lambda epoch: (size > 0) & (get_start_offset(epoch) < quota)
    )
    return F.flatten(F.transform(selected_epochs, build_epoch_spans))
