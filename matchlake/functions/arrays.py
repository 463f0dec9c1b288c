"""Array expressions with explicit handling of null arrays and null elements."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def length(array: Column | str) -> Column:
    """Return the number of elements, or 0 for a null array."""
    return F.coalesce(F.array_size(array), F.lit(0))


def nested_length(arrays: Column | str) -> Column:
    """Count the elements in an array of arrays, treating null arrays at either level as empty."""
    return F.coalesce(
        F.aggregate(arrays, F.lit(0), lambda acc, array: acc + length(array)), F.lit(0)
    )


def flatten_null_safe(arrays: Column | str) -> Column:
    """Flatten an array of arrays. Unlike with `flatten`, a null inner array doesn't make the result null."""
    return F.flatten(F.array_compact(arrays))


def distinct_values(array: Column | str) -> Column:
    """Return the distinct non-null elements, or an empty array if the input is null."""
    return F.coalesce(F.array_except(array, F.array(F.lit(None))), F.array())


def has_duplicates(array: Column | str) -> Column:
    """Check whether any non-null element occurs more than once."""
    return length(F.array_compact(array)) > length(distinct_values(array))


def zip_shortest(left: str, right: str) -> Column:
    """Zip two array columns, truncating to the shorter one; `arrays_zip` alone would pad with nulls."""
    return F.slice(F.arrays_zip(left, right), 1, F.least(length(left), length(right)))


def leave_one_out_subsets(members: Column | str) -> Column:
    """Return every subset that omits exactly one element of the given set."""
    return F.transform(members, lambda member: F.array_except(members, F.array(member)))
