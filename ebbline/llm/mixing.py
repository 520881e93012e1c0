"""Mix sources to target weights with hash-threshold sampling, using only built-in Spark functions.

Each document gets a sampling hash from its ID. A source is repeated in full as many times as fits its
target, followed by a partial pass over the documents whose hash is below a threshold. The threshold
comes from a histogram of sizes over the leading hash bits; only the bucket where the budget runs out
is refined, using the next bits. Documents are never sorted, and samples are nested: a larger target
selects a superset of what a smaller one does.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ebbline.llm.frames import size_aware_join
from ebbline.operators.numbering import add_row_numbers
from ebbline.sources.scratch import pin

_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 12


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _SAMPLING_HASH_BITS)


def compute_source_sizes(doc_sizes: DataFrame) -> DataFrame:
    """Return the total ``size`` of each ``source``, including the null source, as ``source_size``."""
    return pin(
        doc_sizes.groupBy("source").agg(
            coalesce(F.sum("size"), lit(0)).alias("source_size")
        )
    )


def assign_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``weight`` column by cycling through ``weights``, with sources in code point order and nulls last."""
    flagged = sources.withColumn("unnamed", isnull("source"))
    ranked = add_row_numbers(
        flagged, ["unnamed", "source"], "rank", 0, order_is_key=True
    )
    weight = lit([float(weight) for weight in weights])[
        (col("rank") % len(weights)).cast("int")
    ]
    return ranked.withColumn("weight", weight).drop("unnamed", "rank")


def allocate_budget(
    sources: DataFrame, budget_ratio: float, max_repeats: float
) -> DataFrame:
    """Add a ``target`` size for each source, based on its ``source_size`` and ``weight``.

    The budget is ``budget_ratio`` times the total size and is split in proportion to weight. Each
    target is capped at ``max_repeats`` times its source's size. The excess is redistributed to the
    other sources by weight, and is left unused once all are capped. Sources with a null, zero or
    negative weight get a target of 0.
    """
    sources = pin(sources)
    weight = greatest("weight", lit(0.0))
    max_target = col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_target
        remaining_budget = F.sum("source_size") * float(budget_ratio) - F.sum(
            when(is_capped, max_target).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(weight * scale, max_target))
        scale = next_scale


def _find_boundary_buckets(candidates: DataFrame, shift: int) -> DataFrame:
    """Find the hash bucket where each source's cumulative size reaches ``wanted``.

    In the result, ``wanted`` is the size still needed from that bucket.
    """
    histogram = candidates.groupBy(
        "source", "wanted", shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("held"),
        F.min("draw").alias("least"),
        F.max("draw").alias("greatest"),
    )
    # Each window partition has at most one row per bucket, regardless of the source's size.
    preceding_size = F.sum("held").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - col("held")
    return histogram.withColumn("wanted", col("wanted") - preceding_size).filter(
        "wanted > 0 AND wanted <= held"
    )


def find_sampling_thresholds(
    doc_sizes: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Add each source's number of full ``passes`` and the hash ``threshold`` of its partial pass to ``targets``.

    The boundary document is included unless that moves the total further from the target, so a source
    misses its target by at most half that document's size. Rows with the same ID, including a null ID,
    are treated as one document. A null size counts as 0.
    """
    passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
    plan = targets.withColumn("passes", passes)
    remainders = plan.selectExpr(
        "source", "target - passes * source_size AS wanted"
    ).filter("wanted > 0")
    hashed_docs = doc_sizes.filter("size > 0").select(
        "source", "size", _sampling_hash(seed).alias("draw")
    )
    candidates = size_aware_join(hashed_docs, remainders, ["source"], "inner")
    resolved = None
    for shift in range(_SAMPLING_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundaries = pin(_find_boundary_buckets(candidates, shift))
        newly_resolved = boundaries.filter("least = greatest")
        resolved = (
            newly_resolved if resolved is None else resolved.union(newly_resolved)
        )
        unresolved = boundaries.filter("least < greatest").select(
            "source", "bucket", "wanted"
        )
        if unresolved.isEmpty():
            break
        bucketed = candidates.drop("wanted").withColumn(
            "bucket", shiftright("draw", shift)
        )
        candidates = pin(
            size_aware_join(bucketed, unresolved, ["source", "bucket"], "inner").drop(
                "bucket"
            )
        )
    thresholds = resolved.selectExpr(
        "source", "least + if(2 * wanted >= held, 1, 0) AS threshold"
    )
    return pin(size_aware_join(plan, thresholds, ["source"]).fillna({"threshold": 0}))


def plan_mix(
    doc_sizes: DataFrame,
    weights: Sequence[float],
    budget_ratio: float,
    max_repeats: float,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan for rows of ``doc_id``, ``source`` and ``size``.

    Weights are assigned as in ``assign_cyclic_weights``. To weight sources by name, join the weights to
    the output of ``compute_source_sizes``, then call ``allocate_budget`` and ``find_sampling_thresholds``.
    """
    targets = allocate_budget(
        assign_cyclic_weights(compute_source_sizes(doc_sizes), weights),
        budget_ratio,
        max_repeats,
    )
    return find_sampling_thresholds(doc_sizes, targets, seed)


def compute_repeat_counts(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row of ``docs`` as the struct ``row``, with its source's plan and its number of ``copies``.

    A null source is treated like any other source. Sources missing from the plan get zero copies.
    """
    hashed_docs = docs.select(
        struct("*").alias("row"), "source", _sampling_hash(seed).alias("draw")
    )
    copies = expr("coalesce(passes + if(draw < threshold, 1, 0), 0)")
    return (
        size_aware_join(hashed_docs, plan, ["source"])
        .withColumn("copies", copies)
        .drop("draw")
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each row of ``docs`` as many times as the plan specifies, leaving all columns unchanged.

    Empty and null texts have size 0 and are sampled by hash like any other row. Empty input produces
    empty output.
    """
    copy_index = explode(sequence(lit(1), "copies"))
    return (
        compute_repeat_counts(docs, plan, seed)
        .filter("copies > 0")
        .select("row", copy_index)
        .select("row.*")
    )
