"""Column expressions over whole texts. None costs more than sorting the words or lines of a single text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    get,
    greatest,
    left,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    transform,
    unhex,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    A named column does not guarantee this: the optimizer may inline it into a lambda, which runs once per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def text_or_empty(column: str = "text") -> Column:
    return coalesce(column, lit(""))


def words_of(text: Column, pattern: str = WORD) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def sliding_windows(
    words: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` words.

    A shorter array yields one null-padded window, and an empty array yields no windows.

    :param words: an array bound by :func:`let`.
    """
    starts = F.slice(
        sequence(lit(0), greatest(size(words) - width, lit(0))), 1, size(words)
    )
    return transform(
        starts,
        lambda start: combine(*(get(words, start + offset) for offset in range(width))),
    )


def drop_lines(lines: Column, drop_positions: Column) -> Column:
    """Join ``lines`` with newlines, excluding those at the zero-based ``drop_positions``."""

    def join_remaining_lines(bound_lines: Column) -> Column:
        positions = array_except(
            sequence(lit(0), size(bound_lines) - 1), drop_positions
        )
        return array_join(
            transform(positions, lambda position: bound_lines[position]), "\n"
        )

    return let(lines, join_remaining_lines)


def digest(text: Column) -> Column:
    """Return a 128-bit hash of ``text``, wide enough to make collisions negligible at any corpus size."""
    return unhex(left(sha2(text, 256), lit(32)))


def document_key() -> Column:
    """Return a composite key of document id and text hash. It sorts by id and matches in joins even for null ids."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
