"""Source mixing to target weights using Pareto order sampling (Rosén, 1997).

Sizes are word counts. Each source is first replicated in full as many times as fits its target. The
remainder is a fixed-size sample: documents are ranked by the ratio of random odds to inclusion odds
and taken in ascending order until the word count is closest to the target.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.llm.frames import ROW_KEY, row_key
from homeledger.llm.twins import DuplicateKeys
from homeledger.llm.words import WORD_PATTERN
from homeledger.operators.joins import join_lookup, lookup_table
from homeledger.operators.ordering import add_row_numbers
from homeledger.runtime import Checkpoint, checkpoint

# Weights keyed by source name (unlisted sources get 0), or a sequence assigned round-robin in source name order.
Weights = Mapping[str | None, float] | Sequence[float]


def _assign_source_weights(sources: Checkpoint, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.frame.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        return join_lookup(sources.frame, weights_df, ["source"]).fillna(
            {"weight": 0.0}
        )
    numbered_sources = add_row_numbers(sources, [F.asc_nulls_last("source")], "place")
    round_robin_weight = F.lit([float(weight) for weight in weights])[
        ((F.col("place") - 1) % len(weights)).cast("int")
    ]
    return numbered_sources.withColumn("weight", round_robin_weight).drop("place")


def compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, volume: float, max_copies: int
) -> DataFrame:
    """Compute ``source_rows``, ``source_size`` and ``target`` for each ``source``.

    A budget of ``volume`` times the total size is allocated by weight. Each source is capped at ``max_copies``
    times its size, and the excess is redistributed to the other sources until none exceeds its cap.
    """
    totals = doc_sizes.groupBy("source").agg(
        F.count("*").alias("source_rows"), F.sum("size").alias("source_size")
    )
    sources = checkpoint(totals, words=F.sum("source_size"))
    weighted_sources = _assign_source_weights(sources, weights)
    budget = volume * (sources.measured["words"] or 0)
    cap = F.col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        capped_words, uncapped_weight = weighted_sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight if uncapped_weight else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return weighted_sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, cap)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def _compute_inclusion_scales(
    doc_sizes: DataFrame, quotas: Checkpoint, sampling_weight: Column
) -> DataFrame:
    """Compute the ``scale`` at which each source's expected sampled word count equals its ``remainder``.

    The inclusion probability is ``min(1, scale * sampling_weight)``. Each distinct size yields a candidate
    scale by assuming that all larger documents have probability 1. The largest candidate is the solution.
    """
    words_by_size = (
        doc_sizes.filter("size > 0")
        .groupBy("source", "size")
        .agg(F.sum("size").alias("words"))
    )
    size_window = Window.partitionBy("source").orderBy("size")
    guaranteed_words = F.col("source_size") - F.sum("words").over(size_window)
    candidate_scale = (F.col("remainder") - guaranteed_words) / F.sum(
        sampling_weight * F.col("words")
    ).over(size_window)
    candidates = join_lookup(words_by_size, quotas, ["source"]).select(
        "source", candidate_scale.alias("scale")
    )
    return candidates.groupBy("source").agg(F.max("scale").alias("scale"))


def _odds(probability: Column) -> Column:
    return F.try_divide(probability, 1 - probability)


def _select_document_sizes(
    documents: DataFrame, passthrough_col: Column | str
) -> DataFrame:
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    return documents.select(
        *row_key("doc_id", "source", "text"),
        "source",
        word_count.alias("size"),
        passthrough_col
    )


def _add_pareto_ranks(
    df: DataFrame, quotas: Checkpoint, sampling_weight: Column, seed: int
) -> DataFrame:
    """Add each row's source quota, ``inclusion`` probability, Pareto sort key (``place``) and rank ``band``.

    A source with n rows has about sqrt(n) bands. The band is -1 for probability 1 and null for probability 0.
    """
    inclusion = F.least(
        F.coalesce(F.col("scale") * sampling_weight, F.lit(0.0)), F.lit(1.0)
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(*ROW_KEY, "occurrence", F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    with_draws = join_lookup(df, quotas, ["source"]).withColumns(
        {"inclusion": inclusion, "uniform": uniform}
    )
    ranked = with_draws.withColumn(
        "rank", F.try_divide(_odds(F.col("uniform")), _odds(F.col("inclusion")))
    )
    scaled_rank = F.col("rank") * _odds(F.try_divide("remainder", "source_size"))
    rank_band = F.floor(
        F.coalesce(scaled_rank / (1 + scaled_rank), "uniform") * F.sqrt("source_rows")
    )
    band = F.when(F.col("inclusion") == 1, -1).when(F.col("inclusion") > 0, rank_band)
    return ranked.withColumns(
        {"band": band, "place": F.struct("rank", *ROW_KEY, "occurrence")}
    )


def _find_sample_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find each source's cutoff band (``last_band``) and the last sort key sampled in it (``last_place``), if any.

    Word counts per band are aggregated map-side, so only the rows in the cutoff band are shuffled and sorted.
    """
    band_totals = (
        ranked.dropna(subset="band")
        .groupBy("source", "remainder", "band")
        .agg(F.sum("size").alias("words"))
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("band")
    ) - F.col("words")
    sampled_bands = band_totals.withColumn("ahead", preceding_words).filter(
        "band >= 0 AND ahead < remainder"
    )
    cutoff_bands = sampled_bands.groupBy("source").agg(
        F.max("band").alias("band"), F.max("ahead").alias("ahead")
    )

    cutoff_rows = join_lookup(ranked, cutoff_bands, ["source", "band"], "inner")
    midpoint = (
        F.col("ahead")
        + F.sum("size").over(Window.partitionBy("source").orderBy("place"))
        - F.col("size") / 2
    )
    marked_rows = cutoff_rows.withColumn(
        "taken", F.when(midpoint < F.col("remainder"), F.col("place"))
    )
    return marked_rows.groupBy("source").agg(
        F.max("band").alias("last_band"), F.max("taken").alias("last_place")
    )


class _MixPlan:
    """Per-source sampling rules from which each row's copy count can be computed independently."""

    def __init__(
        self,
        documents: DataFrame,
        weights: Weights,
        volume: float,
        max_copies: int,
        length_bias: float,
        seed: int,
    ):
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if (
            not weight_values
            or min(*weight_values, volume, max_copies, length_bias) < 0
        ):
            raise ValueError(
                "Give at least one weight. No weight, volume, max_copies or length_bias may be negative."
            )
        self.sized = checkpoint(_select_document_sizes(documents, "doc_id")).frame
        self._twins = DuplicateKeys(self.sized, [*ROW_KEY, "source"])
        self._appeal = F.when(F.col("size") > 0, F.pow("size", length_bias))
        self._seed = seed

        full_copies = F.coalesce(
            F.floor(F.try_divide("target", "source_size")), F.lit(0)
        )
        targets = compute_source_targets(
            self.sized, weights, volume, max_copies
        ).withColumn("whole", full_copies)
        quotas = lookup_table(
            targets.withColumn(
                "remainder", F.expr("greatest(target - whole * source_size, 0)")
            )
        )
        quotas_with_scale = lookup_table(
            join_lookup(
                quotas.frame,
                _compute_inclusion_scales(self.sized, quotas, self._appeal),
                ["source"],
            )
        )
        self._rules = lookup_table(
            join_lookup(
                quotas_with_scale.frame,
                _find_sample_cutoffs(self._rank(self.sized, quotas_with_scale)),
                ["source"],
            )
        )

    def _rank(self, doc_sizes: DataFrame, quotas: Checkpoint) -> DataFrame:
        return _add_pareto_ranks(
            self._twins.numbered(doc_sizes, "occurrence"),
            quotas,
            self._appeal,
            self._seed,
        )

    def with_copies(self, doc_sizes: DataFrame) -> DataFrame:
        """Add ``copies`` and the source's sampling rule. The rows must be the ones the plan was built from."""
        is_sampled = F.expr(
            "band < 0 OR band < last_band OR (band = last_band AND place <= last_place)"
        )
        copies = F.col("whole") + F.when(is_sampled, 1).otherwise(0)
        return self._rank(doc_sizes, self._rules).withColumn(
            "copies", copies.cast("int")
        )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 2,
    length_bias: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of ``documents`` (``doc_id``, ``source``, ``text``) the mix includes.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words across all copies), ``source``,
    ``copies`` and ``inclusion``, the probability of one extra copy beyond the source's full copies. This is
    proportional to ``size ** length_bias``: 0 samples uniformly, 1 samples by size. Each source's output word
    count is within half a document of its target, and the result is deterministic for a given ``seed``.

    A null source is treated as a separate source and sorts last. Null texts and texts without words have size 0
    and get only the full copies. Duplicate rows and rows with a null id are sampled individually, and rank ties
    go to the smaller id. Other columns are ignored, and empty input returns an empty plan.
    """
    plan = _MixPlan(documents, weights, volume, max_copies, length_bias, seed)
    return plan.with_copies(plan.sized).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
        "inclusion",
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 2,
    length_bias: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``documents`` by its copy count from ``plan_mix``, preserving all columns.

    Copy counts are evaluated map-side, so texts are shuffled only to distinguish duplicate rows.
    """
    plan = _MixPlan(documents, weights, volume, max_copies, length_bias, seed)
    with_copy_counts = plan.with_copies(
        _select_document_sizes(documents, F.struct("*").alias("document"))
    )
    return with_copy_counts.select(
        "document", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("document.*")
