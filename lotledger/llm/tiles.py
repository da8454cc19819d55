"""Split a group's pairwise comparisons into tiles, so a skewed group is spread across tasks.

Members are assigned to parts by hash, which is deterministic across task retries. A tile is a pair
of parts, and every pair of members to compare shares a tile. Tile ids are local to their group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)


def part_count(group_size: Column, part_size: int) -> Column:
    """Return the number of parts of about `part_size` members that a group needs (at least one)."""
    return greatest(ceil(group_size / part_size), lit(1))


def assign_part(member: Column | str, num_parts: Column) -> Column:
    """Return the member's zero-based part index, assigned by hash."""
    return pmod(xxhash64(member), num_parts)


def tiles_in_row(row_index: Column, num_columns: Column) -> Column:
    """Generate the ids of the tiles that pair a left-side part with every right-side part."""
    return explode(sequence(row_index * num_columns, (row_index + 1) * num_columns - 1))


def tiles_in_column(
    column_index: Column, num_rows: Column, num_columns: Column
) -> Column:
    """Generate tile ids for a right-side part, as the counterpart of `tiles_in_row`."""
    return explode(
        sequence(column_index, column_index + (num_rows - 1) * num_columns, num_columns)
    )


def tiles_within(part: Column, num_parts: Column) -> Column:
    """Generate the ids of the self-join tiles that pair a part with itself and every other part."""

    def tile_id(other_part: Column) -> Column:
        return least(part, other_part) * num_parts + greatest(part, other_part)

    return explode(transform(sequence(lit(0), num_parts - 1), tile_id))
