"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame functions.

The mix consists of blocks with a fixed number of words. Blocks are allocated to sources by highest quotient, and the
allocation order is split into shards. Each shard therefore has integer quotas close to the target mixture, and
rounding errors do not accumulate across shards. A source fills its quotas from its documents in a seeded order, and
starts a new epoch when they are exhausted.

Documents are always processed in evenly sized ranges. The table with one row per source is sorted by a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patloom.llm.documents import WORD, text_or_empty
from patloom.llm.lineup import with_prefix_sum
from patloom.llm.staging import stage
from patloom.operators.skew import lookup

# Maps the source name column to a weight column. Evaluated on a table with one row per source.
Weights = Callable[[Column], Column]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. The ``None`` key matches documents with a null source."""

    def get_weight(source: Column) -> Column:
        cases = (
            F.when(source.eqNullSafe(F.lit(name)), weight)
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(default))

    return get_weight


def cycling_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources in code point order, with the null source last."""

    def get_weight(source: Column) -> Column:
        source_idx = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.array(*map(F.lit, cycle))[source_idx % len(cycle)]

    return get_weight


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    * ``budget``: the size of the mix, as a fraction of the total word count.
    * ``max_epochs``: the maximum number of passes over a source. Any shortfall is redistributed to the other
      sources by weight.
    * ``shards``: the number of output shards, each with the target mixture.
    * ``max_block_words``, ``precision``: a block holds ``max_block_words`` words, capped at ``precision`` times the
      smallest target.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 3
    shards: int = 16
    max_block_words: int = 1024
    precision: float = 0.002
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.max_epochs, self.shards, self.max_block_words) < 1
            or self.budget < 0
        ):
            raise ValueError(
                "max_epochs, shards and max_block_words must be positive, and budget not negative"
            )


def _compute_source_targets(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``origin, source_size, target`` for each source, with the global ``mix_words`` and ``block_words``.

    Sources saturate in order of limit / weight. For each source, assuming that exactly the preceding ones are
    saturated gives a candidate rate (words per unit of weight) for the rest. The true rate is the largest of these.
    """
    sources = sized_docs.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn(
        "weight",
        F.greatest(config.weights(F.col("origin.source")).cast("double"), F.lit(0)),
    )
    limit = F.col("source_size") * config.max_epochs
    weight = F.col("weight")
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        F.try_divide(limit, weight).asc_nulls_last(), "origin"
    )
    running_window = saturation_window.rowsBetween(Window.unboundedPreceding, 0)
    remaining_words = F.sum("source_size").over(global_window) * config.budget - (
        F.sum(limit).over(running_window) - limit
    )
    remaining_weight = F.sum(weight).over(global_window) - (
        F.sum(weight).over(running_window) - weight
    )
    min_target = F.min(F.nullif("target", F.lit(0.0))).over(global_window)
    block_words = F.greatest(
        F.least(F.floor(min_target * config.precision), F.lit(config.max_block_words)),
        F.lit(1),
    )
    return (
        sources.withColumn(
            "rate", F.when(weight > 0, F.try_divide(remaining_words, remaining_weight))
        )
        .withColumn(
            "target",
            F.when(
                weight > 0, F.least(limit, weight * F.max("rate").over(global_window))
            ).otherwise(0.0),
        )
        .withColumns(
            {
                "mix_words": F.sum("target").over(global_window),
                "block_words": block_words,
            }
        )
        .drop("weight", "rate")
    )


def allocate_shard_quotas(targets: DataFrame, n_shards: int) -> DataFrame:
    """Compute ``origin, shard, first_block, quota`` from ``origin, target, mix_words, block_words``.

    A source's zero-based block ``n`` has the quotient ``target / (2n + 1)``, and every prefix of the shards holds
    the blocks with the highest quotients; ties go to the first source. With S sources, the divisor that yields H
    blocks lies between those whose exact shares sum to H - S/2 and H + S/2. All but a few blocks per source are
    therefore guaranteed, and only the remaining candidates are exploded and ranked.
    """
    active_sources = targets.filter("target > 0").withColumn(
        "slack", F.count("*").over(Window.partitionBy()) / 2 + 1
    )
    total_blocks = F.round(F.col("mix_words") / F.col("block_words")).cast("long")
    source_shards = active_sources.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    )
    source_shards = source_shards.withColumn(
        "house",
        F.call_function("div", total_blocks * (F.col("shard") + 1), F.lit(n_shards)),
    )

    def compute_rounded_share(n_blocks: Column) -> Column:
        return F.greatest(
            F.floor(n_blocks * F.col("target") / F.col("mix_words") + 0.5), F.lit(0)
        )

    shard_window = Window.partitionBy("shard")
    quotient_window = shard_window.orderBy(
        F.expr("target / (2 * block + 1)").desc(), "origin"
    )
    allocations = (
        source_shards.withColumn(
            "certain", compute_rounded_share(F.expr("house - slack"))
        )
        .withColumn("contested", F.col("house") - F.sum("certain").over(shard_window))
        .withColumn(
            "block",
            F.explode(
                F.sequence("certain", compute_rounded_share(F.expr("house + slack")))
            ),
        )
        .withColumn("won", F.row_number().over(quotient_window) <= F.col("contested"))
        .groupBy("origin", "shard")
        .agg((F.max("certain") + F.count_if("won")).alias("end_block"))
        .withColumn(
            "first_block",
            F.lag("end_block", 1, 0).over(
                Window.partitionBy("origin").orderBy("shard")
            ),
        )
    )
    return allocations.selectExpr(
        "origin", "shard", "first_block", "end_block - first_block AS quota"
    )


def _document_epochs(max_epochs: int) -> Column:
    """Return a span per epoch that samples the document: its ``start`` offset in the source and ``words`` sampled."""

    def build_span(epoch: Column) -> Column:
        start = epoch * F.col("source_size") + F.col("before")
        return F.struct(
            start.alias("start"),
            F.least("size", F.expr("blocks * block_words") - start).alias("words"),
        )

    return F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)), build_span),
        lambda span: span["words"] > 0,
    )


class Mix:
    """A weighted mix of ``docs``, which must have a ``source`` column. Deterministic under any partitioning.

    A document's size is its word count. Documents with no words or a null text are listed but never sampled. The
    null source is treated like any other, and duplicate rows count as separate documents. Sources with a null or
    non-positive weight are not sampled. If the sources cannot fill the budget, each contributes up to its epoch
    limit. ``carry`` names the input columns to pass through to :meth:`rows`.
    """

    def __init__(
        self, docs: DataFrame, config: MixConfig, carry: Sequence[str] = ("*",)
    ):
        sized_docs = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            # Wrap the source in a struct to make the join key null-safe.
            F.struct(F.col("source").cast("string").alias("source")).alias("origin"),
            F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"),
            F.xxhash64(F.lit(config.seed), "doc_id", text_or_empty()).alias("draw"),
            F.struct(*carry).alias("row"),
        )
        sized_docs = stage(sized_docs, "sizes")
        targets = stage(_compute_source_targets(sized_docs, config), "targets")
        self._quotas = stage(allocate_shard_quotas(targets, config.shards), "quotas")
        block_counts = self._quotas.groupBy("origin").agg(
            F.sum("quota").alias("blocks")
        )
        sources = targets.join(block_counts, "origin", "left").fillna(0, ["blocks"])
        self._chosen = (
            with_prefix_sum(sized_docs, "origin", F.col("size"), sources)
            .withColumn("readings", _document_epochs(config.max_epochs))
            .withColumn(
                "taken",
                F.aggregate(
                    "readings.words", F.lit(0).cast("long"), lambda total, n: total + n
                ),
            )
        )

    def quotas(self) -> DataFrame:
        """Return each source's block quota per shard: ``source, shard, first_block, quota``."""
        return self._quotas.select("origin.source", "shard", "first_block", "quota")

    def documents(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` per row; ``taken`` sums words over epochs."""
        return self._chosen.select(
            "doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def segments(self) -> DataFrame:
        """Return the exact contents of every block: ``shard, source, block, doc_id, first_word, words``."""
        shard_ends = self._quotas.groupBy("origin").agg(
            F.collect_list(F.expr("first_block + quota")).alias("ends")
        )
        spans = self._chosen.select(
            "origin", "doc_id", "block_words", F.inline("readings")
        )
        segments = lookup(
            stage(spans, "readings"), stage(shard_ends, "shards"), "origin"
        ).selectExpr(
            "*",
            "explode(sequence(start DIV block_words, (start + words - 1) DIV block_words)) AS block",
        )
        return segments.selectExpr(
            "size(filter(ends, bound -> bound <= block)) AS shard",
            "origin.source",
            "block",
            "doc_id",
            "greatest(block * block_words - start, 0) AS first_word",
            "least((block + 1) * block_words - start, words) - first_word AS words",
        )

    def rows(self) -> DataFrame:
        """Return the mix as whole input rows, each repeated as many times as it is sampled.

        Only the document that ends a source's last block can be partially sampled. That partial copy is included if
        it covers at least half the document.
        """
        n_copies = F.round(F.try_divide("taken", "size")).cast("int")
        return self._chosen.select(
            F.explode(F.array_repeat("row", n_copies)).alias("row")
        ).select("row.*")
