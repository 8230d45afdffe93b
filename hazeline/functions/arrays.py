"""SQL expressions over the record arrays of one batch.

They are SQL strings so that they can be nested in lambda functions and are cheap to generate in bulk.
Duplicates are detected by sorting, since Spark's built-in array functions compare structs pairwise.
"""


def sorted_distinct(array_expr: str) -> str:
    """Return SQL that sorts and deduplicates an array, using null-safe equality."""
    return _eval_on_sorted(
        array_expr,
        "filter(sorted, (item, i) -> i = 0 OR NOT item <=> get(sorted, i - 1))",
    )


def count_duplicates(array_expr: str) -> str:
    """Return SQL that counts the non-null elements that have a duplicate, including the first occurrence."""
    return _eval_on_sorted(
        array_expr,
        "array_size(filter(sorted, (item, i) -> item = get(sorted, i - 1) OR item = get(sorted, i + 1)))",
    )


def _eval_on_sorted(array_expr: str, expression: str) -> str:
    """Return SQL that sorts the array once and evaluates `expression` with the result bound to `sorted`."""
    return f"transform(array(sort_array({array_expr})), sorted -> {expression})[0]"
