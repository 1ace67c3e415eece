"""Mix data sources according to a curriculum whose weights change during training.

A schedule defines each source's weight as a piecewise linear curve over evenly spaced points from
the start of training (0) to the end (1). The integral of the curve is the source's overall weight
and determines its target word count. The cumulative integral is its cumulative demand; inverting
it maps a document's word offset in the source's stream to a position in training.

A source's stream is a deterministic shuffle of its documents, repeated if necessary. Cumulative
word counts are computed per band (a range of the shuffle hash), so no source is funneled through a
single task. Sources stay in a DataFrame, so their number is not limited. When the target falls
inside a document, shorter documents from the end of the shuffle backfill the gap, so one very long
text cannot push a source far from its target.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    element_at,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_mod,
    when,
    xxhash64,
)

from surgecast.llm.support.columns import (
    literal_array,
    temp_column_names,
    bind_once,
    word_count,
)
from surgecast.operators.numbering import with_row_index
from surgecast.sources.scratch import materialize, scratch_tables

MAX_BACKFILL_CANDIDATES = 256

Schedule = Callable[[DataFrame], DataFrame]
"""Adds ``weights``, an array of two or more non-negative numbers, to each ``source`` row."""


def fixed_schedule(
    weights: Mapping[str | None, Sequence[float]],
    default_weights: Sequence[float] = (0, 0),
) -> Schedule:
    """Return a schedule using ``weights`` for listed sources and ``default_weights`` otherwise."""
    if any(
        len(curve) < 2 or min(curve) < 0
        for curve in (*weights.values(), default_weights)
    ):
        raise ValueError("a source needs two or more weights, none of them negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [
            (name, [float(weight) for weight in curve])
            for name, curve in weights.items()
        ]
        curves = sources.sparkSession.createDataFrame(
            rows, "name string, curve array<double>"
        )
        joined = sources.join(curves, col("source").eqNullSafe(col("name")), "left")
        curve = coalesce("curve", literal_array(default_weights, "double"))
        return joined.withColumn("weights", curve).drop("name", "curve")

    return add_weights


def cycling_schedule(cycle: Sequence[float] = (1, 2, 3), tilt: float = 0.5) -> Schedule:
    """Return a schedule that assigns mean weights from ``cycle`` to the sources round-robin.

    Sources are sorted by code point, nulls last. Each weight starts closer to a uniform mix, by
    ``tilt`` times its distance from it, and ends the same amount further away, so the most heavily
    weighted sources dominate the end of training.
    """

    def add_weights(sources: DataFrame) -> DataFrame:
        mean = get(
            literal_array(cycle, "double"), (col("rank") % len(cycle)).cast("int")
        )
        delta = greatest(tilt * (mean - sum(cycle) / len(cycle)), -mean)
        curve = array(mean - delta, mean + delta)
        ranked = with_row_index(sources, "rank", asc_nulls_last("source"))
        return ranked.withColumn("weights", curve).drop("rank")

    return add_weights


def plan_curriculum(
    docs: DataFrame,
    schedule: Schedule,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    max_backfill_candidates: int = MAX_BACKFILL_CANDIDATES,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add ``positions``: the points in training, between 0 and 1, at which each document is used.

    A total of ``budget`` times the corpus word count is allocated to the sources by weight. Each
    source is capped at ``max_epochs`` times its own word count, and the excess is redistributed
    among the others. Documents are never split. The document that would cross the target is
    replaced by those of the last ``max_backfill_candidates`` in the shuffle that still fit, unless
    keeping it gets closer to the target; at worst, a source misses its target by half that
    document. Also adds ``size`` (word count), ``source_size``, the source's ``target`` and
    ``taken`` (words used, including repeats).

    A null source is treated as a separate source. Null or empty texts have no words and are never
    selected, and very long texts are selected whole or not at all. Duplicate rows and rows with a
    null id each count as a document. Empty input gives an empty result, and input columns named
    like the added ones are overwritten. The result depends on the rows and ``seed``, not on the
    partitioning.
    """
    size_col, hash_col, key_col, plan_col, offset_col = temp_column_names(
        docs, "size", "draw", "key", "plan", "before"
    )
    band_bits = (
        8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    band_key = struct(
        col(source_col).cast("string").alias("source"),
        shiftright(hash_col, 64 - band_bits).alias("band"),
    )
    banded_docs = docs.withColumns(
        {
            size_col: word_count(text_col),
            hash_col: xxhash64(lit(seed), id_col, text_col),
        }
    ).withColumn(key_col, band_key)
    with scratch_tables(docs.sparkSession, "curriculum") as checkpoint:
        sizes = checkpoint(
            banded_docs.select(key_col, hash_col, size_col).toDF("key", "draw", "size")
        )
        bands = checkpoint(_aggregate_bands(sizes))
        sources = checkpoint(_apply_schedule(bands, schedule))
        sources = sources.withColumn(
            "target", _capped_target(sources, budget, max_epochs)
        )
        bands = _join_sources(bands, sources)
        bands = _join_sources(
            bands,
            _compute_source_cutoffs(
                _find_boundary_documents(sizes, bands, max_backfill_candidates)
            ),
        )
        plans = materialize(
            bands.select("key", _band_plan().alias("plan")), "curriculum-bands"
        )

    cumulative_window = (
        Window.partitionBy(key_col)
        .orderBy(hash_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    plan, n_words = col(plan_col), col(size_col)
    midpoints = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: epoch * plan.source_size + col(offset_col) + n_words / 2,
    )
    before_cutoff = F.filter(
        midpoints, lambda midpoint: (n_words > 0) & (midpoint < plan.stop)
    )
    backfills = F.filter(
        plan.stand_ins, lambda backfill: backfill.draw == col(hash_col)
    )
    selected = concat(before_cutoff, coalesce(backfills["middle"], array()))
    positions = transform(
        selected, lambda midpoint: _position_at_share(midpoint / plan.target, plan)
    )
    return (
        banded_docs.join(plans.toDF(key_col, plan_col), key_col)
        .withColumn(
            offset_col, plan.offset + F.sum(size_col).over(cumulative_window) - n_words
        )
        .withColumns(
            {"size": n_words, "source_size": plan.source_size, "target": plan.target}
        )
        .withColumn("positions", positions)
        .withColumn("taken", n_words * size("positions"))
        .drop(size_col, hash_col, key_col, plan_col, offset_col)
    )


def training_order(docs: DataFrame, schedule: Schedule, **options) -> DataFrame:
    """Return ``docs`` with one row per use in training, range-partitioned and sorted by position.

    Files written from the result are in training order when sorted by name. See
    :func:`plan_curriculum` for ``options`` and edge cases; no input column is overwritten.
    """
    (row_col,) = temp_column_names(docs, "row")
    planned = plan_curriculum(
        docs.withColumn(row_col, struct("*")), schedule, **options
    )
    exploded = planned.select(
        col(row_col).alias("row"), explode("positions").alias("position")
    )
    source = col("row")[options.get("source_col", "source")]
    return exploded.orderBy("position", source).select("row.*")


def _aggregate_bands(sizes: DataFrame) -> DataFrame:
    """Compute each band's word count (``words``) and word ``offset`` within its source.

    ``later`` is the number of non-empty texts in the source's subsequent bands.
    """
    bands = sizes.groupBy("key").agg(
        F.sum("size").alias("words"), count_if(col("size") > 0).alias("texts")
    )
    source_window = Window.partitionBy("key.source")
    offset = F.sum("words").over(source_window.orderBy("key.band")) - col("words")
    texts_after = F.sum("texts").over(source_window.orderBy(desc("key.band"))) - col(
        "texts"
    )
    return bands.select(
        "key", "words", offset.alias("offset"), texts_after.alias("later")
    )


def _apply_schedule(bands: DataFrame, schedule: Schedule) -> DataFrame:
    source_sizes = bands.groupBy("key.source").agg(F.sum("words").alias("source_size"))
    return schedule(source_sizes).withColumn(
        "demand", _cumulative_integral(col("weights"))
    )


def _join_sources(bands: DataFrame, sources: DataFrame) -> DataFrame:
    join_condition = col("key.source").eqNullSafe(col("source"))
    return bands.join(sources, join_condition, "left").drop("source")


def _find_boundary_documents(
    sizes: DataFrame, bands: DataFrame, max_candidates: int
) -> DataFrame:
    """Find the document that crosses each source's target, and the unused backfill candidates.

    Duplicate rows collapse into one row with their total ``words``. ``room`` is the number of words
    from the row's start to the target in the last epoch; it is negative for unused documents.
    """
    remaining, n_words = col("room"), col("words")
    last_epoch_words = try_mod(floor("target"), col("source_size"))
    crosses_target = (remaining >= 0) & (remaining < n_words)
    bands = bands.withColumn("room", last_epoch_words - col("offset"))
    bands = bands.filter(crosses_target | (col("later") < max_candidates))

    band_window = Window.partitionBy("key")
    words_before = F.sum(n_words).over(band_window.orderBy("draw")) - n_words
    texts_after = F.sum("texts").over(band_window.orderBy(desc("draw"))) - col("texts")
    return (
        sizes.filter("size > 0")
        .join(bands, "key")
        .groupBy("key", "target", "room", "later", "draw", "size")
        .agg(F.sum("size").alias("words"), count("*").alias("texts"))
        .withColumns(
            {"room": remaining - words_before, "later": col("later") + texts_after}
        )
        .filter(crosses_target | ((remaining < 0) & (col("later") < max_candidates)))
        .select("key.*", "target", "draw", "size", "words", "room")
    )


def _compute_source_cutoffs(boundary_docs: DataFrame) -> DataFrame:
    """Compute each source's cutoff (``stop``) and first-fit backfill documents (``stand_ins``)."""
    target, remaining = col("target"), col("room")
    start = floor(target) - remaining % col("size")
    sources = boundary_docs.groupBy("source", "target").agg(
        F.max(when(remaining >= 0, start)).alias("start"),
        F.max(when(remaining >= 0, start + col("size"))).alias("end"),
        collect_list(when(remaining < 0, struct("draw", "band", "words"))).alias(
            "unused"
        ),
    )

    def make_state(total_words: Column, selected: Column) -> Column:
        return struct(total_words.alias("reached"), selected.alias("chosen"))

    def add_if_fits(acc: Column, doc: Column) -> Column:
        midpoint = acc.reached + doc.words / 2
        total_words = acc.reached + doc.words
        entry = struct(
            doc.band.alias("band"), doc.draw.alias("draw"), midpoint.alias("middle")
        )
        updated = make_state(total_words, array_append(acc.chosen, entry))
        return when(total_words <= target, updated).otherwise(acc)

    empty = literal_array([], "struct<band: long, draw: long, middle: double>")
    backfill = aggregate(
        sort_array("unused"), make_state(col("start"), empty), add_if_fits
    )
    backfill_is_closer = target - col("fill.reached") <= col("end") - target
    return sources.withColumn("fill", backfill).select(
        "source",
        when(backfill_is_closer, col("start")).otherwise(col("end")).alias("stop"),
        when(backfill_is_closer, col("fill.chosen")).alias("stand_ins"),
    )


def _band_plan() -> Column:
    """Build a struct of the band and source fields needed to compute a document's positions."""
    backfills = F.filter(
        "stand_ins", lambda backfill: backfill.band == col("key.band")
    ).alias("stand_ins")
    return struct(
        "offset", "source_size", "target", "weights", "demand", "stop", backfills
    )


def _cumulative_integral(weights: Column) -> Column:
    """Return the cumulative trapezoidal integral of ``weights``, assuming unit spacing."""
    return aggregate(
        sequence(lit(1), size(weights) - 1),
        literal_array([0], "double"),
        lambda areas, i: array_append(
            areas, areas[i - 1] + (weights[i - 1] + weights[i]) / 2
        ),
    )


def _capped_target(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute each source's target word count by water-filling.

    Raises the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    weight = element_at("demand", -1) / (size("weights") - 1)
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level > cap
        remaining_words, uncapped_weight = sources.agg(
            F.sum("source_size") * budget - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= level * (
            1 + 1e-12
        ):
            return least(weight * level, cap)
        level = remaining_words / uncapped_weight


def _position_at_share(share: Column, plan: Column) -> Column:
    """Return the position at which a source's cumulative demand reaches ``share`` of its total.

    Solves a quadratic within the matching segment of the weight curve.
    """
    area = share * element_at(plan.demand, -1)
    weights = plan.weights

    def solve_segment(segment: Column) -> Column:
        start = weights[segment]
        end = weights[segment + 1]
        residual = area - plan.demand[segment]
        weight_at_share = sqrt(
            greatest(start * start + 2 * (end - start) * residual, lit(0.0))
        )
        return (segment + 2 * residual / (start + weight_at_share)) / (
            size(weights) - 1
        )

    return bind_once(
        size(F.filter(plan.demand, lambda demand: demand < area)) - 1, solve_segment
    )
