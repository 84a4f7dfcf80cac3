"""Mix sources to target weights by pivotal sampling (dependent rounding), using only native Spark expressions.

A source with a sampling rate of 1.3 contributes each document once, plus an extra copy with probability 0.3.
Independent Bernoulli sampling would miss the target by a margin that grows with the source. Instead, two undecided
documents randomly redistribute their expected word counts until one is decided, preserving both inclusion
probabilities and the total. The undecided one is paired with the next, first within a small block and then up a tree
of blocks. Only the last document of each source needs a Bernoulli draw, so its error is less than one document.

Deville and Tille, "Unequal probability sampling without replacement through a splitting method", 1998.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from termloom.llm.corpus import KEY_COLUMNS, pack_rows, row_key, materialize_and_cleanup
from termloom.operators.skew import lookup_join, number_rows

# Weights by source name, or a sequence assigned cyclically to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SOURCE_COLUMNS = ["is_unnamed", "source_name"]
_UNIT_COLUMNS = [*KEY_COLUMNS, *_SOURCE_COLUMNS]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Compute how many copies of each document the mix includes.

    ``budget`` times the total word count is allocated to the sources by weight. Each is capped at ``max_epochs`` times
    its own word count, and any excess is redistributed to the others. Returns one row per input row: doc_id, size (word
    count), source_size, target (for its source), taken (words contributed to the mix), source and copies. The result
    is deterministic for given rows and seed, regardless of row order or partitioning.

    A null source is treated as a separate source, and sources missing from a weight mapping contribute nothing.
    Documents without words have size 0 and are not sampled. Rows with the same id, source and text each count but share
    one sampling decision; a null id is treated like any other id. Empty input returns no rows.
    """
    return _assign_copy_counts(docs, weights, budget, max_epochs, seed, fan_in).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        when(~col("is_unnamed"), col("source_name")).alias("source"),
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Return each row, with all its columns, as many times as ``plan_mix`` specifies.

    An appended column numbers the copies from 1. It is named ``copy_no``, or ``copy_no_2`` and so on if that exists.
    """
    candidate_names = chain(["copy_no"], (f"copy_no_{n}" for n in count(2)))
    existing_names = set(map(str.lower, docs.columns))
    copy_no_col = next(name for name in candidate_names if name not in existing_names)
    copy_counts = _assign_copy_counts(
        docs, weights, budget, max_epochs, seed, fan_in
    ).select(*_UNIT_COLUMNS, "copies")
    rows = pack_rows(docs).select("*", *_source_key(col("row.source")))
    return lookup_join(
        rows, copy_counts.filter("copies > 0").distinct(), _UNIT_COLUMNS
    ).select("row.*", explode(sequence(lit(1), "copies")).alias(copy_no_col))


def _source_key(source: Column) -> list[Column]:
    """Encode a source as a null-safe, two-column join key that sorts the null source last."""
    return [
        source.isNull().alias("is_unnamed"),
        coalesce(source.cast("string"), lit("")).alias("source_name"),
    ]


def _assign_copy_counts(
    docs: DataFrame,
    weights: Weights,
    budget: float,
    max_epochs: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    if budget < 0 or max_epochs < 1 or fan_in < 2:
        raise ValueError(
            "A mix needs a budget of 0 or more, at least one epoch and a fan-in of at least 2"
        )
    word_count = regexp_count(
        coalesce(col("text").cast("string"), lit("")), lit(_WORD_PATTERN)
    ).cast("long")
    doc_sizes = materialize_and_cleanup(
        docs.select(
            "doc_id", *row_key(), *_source_key(col("source")), word_count.alias("size")
        )
    )
    totals = doc_sizes.groupBy(_SOURCE_COLUMNS).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
    )
    sources = materialize_and_cleanup(
        _with_weights(materialize_and_cleanup(totals), weights)
    )
    targets = _with_targets(sources, budget, max_epochs).withColumn(
        "rate", zeroifnull(try_divide("target", "source_size"))
    )
    doc_rates = lookup_join(doc_sizes, targets, _SOURCE_COLUMNS)

    fraction = col("rate") - floor("rate")
    undecided = (
        doc_rates.filter((fraction > 0) & (col("size") > 0))
        .groupBy(*_UNIT_COLUMNS, "n_rows", "rate")
        .agg(F.sum("size").cast("double").alias("words"))
        .select(
            *_SOURCE_COLUMNS,
            pmod(xxhash64(*KEY_COLUMNS, lit(seed)), ceil(col("n_rows") / fan_in)).alias(
                "block"
            ),
            struct(
                "words", *KEY_COLUMNS, (col("words") * fraction).alias("mass")
            ).alias("unit"),
        )
    )
    max_blocks = sources.agg(F.max(ceil(col("n_rows") / fan_in))).first()[0] or 1
    selected = _round_hierarchically(undecided, max_blocks, fan_in, seed).withColumn(
        "extra", lit(1)
    )
    copies = when(col("size") > 0, floor("rate") + zeroifnull("extra")).otherwise(0)
    return doc_rates.join(selected, _UNIT_COLUMNS, "left").withColumn(
        "copies", copies.cast("int")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("A mix needs at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        names = lit(list(weights)).cast("array<string>")
        named_weight = zeroifnull(
            get(lit(values), array_position(names, col("source_name")).cast("int") - 1)
        )
        return sources.withColumn(
            "weight",
            when(col("is_unnamed"), weights.get(None, 0.0)).otherwise(named_weight),
        )
    numbered = number_rows(
        sources.withColumn("corpus", lit(0)), ["corpus"], _SOURCE_COLUMNS, "position"
    )
    return numbered.select(
        *sources.columns,
        lit(values)[(col("position") - 1) % len(values)].alias("weight"),
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add word targets by water-filling: raise the words per unit weight until uncapped sources cover the shortfall."""
    limit = (col("source_size") * max_epochs).cast("double")
    level = 0.0
    while True:
        is_capped = col("weight") * level >= limit
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_level = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(limit, col("weight") * level))
        level = next_level


def _round_hierarchically(
    undecided: DataFrame, max_blocks: int, fan_in: int, seed: int
) -> DataFrame:
    """Select the units that get an extra copy. Each tree level passes one undecided unit per block to the next."""
    # Process large documents first so that the remaining undecided one is likely to be small.
    blocks = undecided.groupBy(*_SOURCE_COLUMNS, "block").agg(
        sort_array(collect_list("unit"), asc=False).alias("units")
    )
    level_salt = xxhash64(lit(seed), lit(max_blocks))
    sampled = materialize_and_cleanup(
        blocks.select(
            *_SOURCE_COLUMNS,
            "block",
            _pivotal_sample_block(col("units"), level_salt).alias("end"),
        )
    )
    selected = sampled.select(*_SOURCE_COLUMNS, inline("end.winners")).select(
        _UNIT_COLUMNS
    )
    remaining = sampled.select(
        *_SOURCE_COLUMNS, floor(col("block") / fan_in).alias("block"), col("end.unit")
    )
    if max_blocks > 1:
        return selected.union(
            _round_hierarchically(remaining, -(-max_blocks // fan_in), fan_in, seed)
        )
    root_unit = col("unit")
    selected_roots = remaining.filter(
        _deterministic_uniform(root_unit, lit(seed), lit("root")) * root_unit.words
        < root_unit.mass
    )
    return selected.union(
        selected_roots.select("unit.id", "unit.check", *_SOURCE_COLUMNS)
    )


def _pivotal_sample_block(units: Column, level_salt: Column) -> Column:
    """Reduce a block to its selected units (``winners``) and the one ``unit`` that is still undecided.

    A unit's mass is its expected word count. In each pair, one unit receives the combined mass up to its word count,
    with a probability that preserves both expectations. Then either it is selected or the other has zero mass.
    """

    def pivotal_step(state: Column, candidate: Column) -> Column:
        current = state.unit
        mass = current.mass + candidate.mass
        max_mass = least(current.words, mass)
        min_mass = greatest(mass - candidate.words, lit(0.0))
        current_receives = (
            _deterministic_uniform(candidate, level_salt) * (max_mass - min_mass)
            < current.mass - min_mass
        )

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            selected_state = struct(
                array_append(state.winners, recipient),
                donor.withField("mass", mass - recipient.words),
            )
            undecided_state = struct(state.winners, recipient.withField("mass", mass))
            return when(
                mass >= recipient.words, selected_state.cast(state_type)
            ).otherwise(undecided_state.cast(state_type))

        return when(current_receives, transfer_mass(current, candidate)).otherwise(
            transfer_mass(candidate, current)
        )

    unit_type = "struct<words: double, id: long, check: int, mass: double>"
    state_type = f"struct<winners: array<{unit_type}>, unit: {unit_type}>"
    return aggregate(
        F.slice(units, 2, size(units)),
        struct(array(), units[0]).cast(state_type),
        pivotal_step,
    )


def _deterministic_uniform(unit: Column, *salt: Column) -> Column:
    """Hash the unit and salt to a uniform value in [0, 1), so that task retries draw the same value."""
    return shiftrightunsigned(xxhash64(*salt, unit.id, unit.check), 11) / float(1 << 53)
