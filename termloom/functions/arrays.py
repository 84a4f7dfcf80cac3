"""Array helpers, mostly for converting sparse rows to dense ones after the final shuffle."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    coalesce,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)


def choice_at(choices: Iterable[str], index: Column) -> Column:
    """Return the choice at a zero-based index, or null if out of range. Choices must not contain spaces.

    The list is encoded as a single literal, which keeps query planning cheap for long lists. A lookup is also
    several times faster than formatting a number or date for every row.
    """
    return get(split(lit(" ".join(choices)), " "), index.cast("int"))


def ascending_sequence(first: Column, last: Column) -> Column:
    """Return the numbers or dates from first to last, inclusive. Unlike ``sequence``, this is empty if first > last."""
    return when(first <= last, sequence(first, last)).otherwise(array())


def collect_sparse(position: Column, value: Column) -> Column:
    """Aggregate a group into a sorted array of (position, value) entries, skipping null positions.

    Positions must be unique within the group and come from a bounded range, which limits the array size.
    """
    entry = when(
        position.isNotNull(), struct(position.alias("position"), value.alias("value"))
    )
    return sort_array(collect_list(entry))


def sparse_to_dense(
    entries: Column, length: Column, fill_value: Column | None = None
) -> Column:
    """Expand ``collect_sparse`` output to a dense array of the given length, padding gaps with ``fill_value`` or null.

    Runs in linear time, whereas a map lookup would scan the entries for every position.
    """
    if fill_value is None:
        fill_value = when(lit(False), get(entries, 0).value)

    def fill_gap(index: Column, position: Column) -> Column:
        prev_position = coalesce(get(entries, index - 1).position, lit(-1))
        return array_repeat(fill_value, position - prev_position - 1)

    segments = transform(
        entries,
        lambda entry, index: array_append(fill_gap(index, entry.position), entry.value),
    )
    return concat(flatten(segments), fill_gap(size(entries), length))
