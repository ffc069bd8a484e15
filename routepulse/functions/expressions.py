"""General-purpose expression helpers for ordering, arrays and variable binding."""

from collections.abc import Sequence


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, so that `value` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def min_row_by(order_cols: Sequence[str], payload_cols: Sequence[str] = ()) -> str:
    """Aggregate a group to a struct of its first row when sorted by `order_cols`, nulls last."""
    fields = [f"{column} IS NULL AS no_{column}, {column}" for column in order_cols]
    return f"min(struct({', '.join([*fields, *payload_cols])}))"


def join_distinct_names(names: str) -> str:
    """Join an array of distinct names into one string, in code point order: `100, 20, M41`."""
    return f"array_join(sort_array({names}), ', ')"


def pair_label(start: str, end: str) -> str:
    """Format a pair as `start - end`; null if either value is null."""
    return f"concat({start}, ' - ', {end})"


def _adjacent_slices(items: str) -> str:
    num_pairs = f"greatest(size({items}) - 1, 0)"
    return f"slice({items}, 1, {num_pairs}), slice({items}, 2, {num_pairs})"


def adjacent_pairs(items: str) -> str:
    """Return each pair of consecutive array elements as a struct."""
    return f"arrays_zip({_adjacent_slices(items)})"


def map_adjacent_pairs(items: str, function: str) -> str:
    """Apply a two-argument lambda to each pair of consecutive array elements."""
    return f"zip_with({_adjacent_slices(items)}, {function})"


def array_sum(numbers: str, zero: str = "0D") -> str:
    """Sum an array from left to right."""
    return f"aggregate({numbers}, {zero}, (total, term) -> total + term)"
