"""Compute the Hilbert curve index of a grid cell as a Spark expression.

Each step consumes one bit of every coordinate, as in Hamilton, "Compact Hilbert Indices" (2006).
A small state machine tracks the curve's orientation, so each step is one lookup in a literal table.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    getbit,
    lit,
    split,
)

# The lookup table has n * 4**n entries, and no sort order prunes well beyond a few dimensions.
MAX_DIMENSIONS = 6
MAX_INDEX_BITS = 52


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index for the given coordinates, each from 0 to 2**bits - 1.

    Cells with consecutive indexes are neighbours in the grid.
    """
    dimensions = len(coords)
    if (
        not 1 <= dimensions <= MAX_DIMENSIONS
        or not 1 <= bits * dimensions <= MAX_INDEX_BITS
    ):
        raise ValueError(
            f"A curve takes 1 to {MAX_DIMENSIONS} dimensions of {MAX_INDEX_BITS} bits at most."
        )
    num_corners = 2**dimensions
    num_states = num_corners * dimensions
    transitions = split(lit(",".join(map(str, _steps(dimensions)))), ",").cast(
        "array<long>"
    )

    def get_corner(bit: int) -> Column:
        return sum(
            getbit(coord, lit(bit)) * 2**axis for axis, coord in enumerate(coords)
        )

    def apply_transition(index_and_state: Column, corner: Column) -> Column:
        state = index_and_state % num_states
        transition = get(transitions, (state * num_corners + corner).cast("int"))
        return (index_and_state - state) * num_corners + transition

    corners = array(*map(get_corner, reversed(range(bits))))
    packed_result = aggregate(corners, lit(0).cast("long"), apply_transition)
    return call_function("div", packed_result, lit(num_states))


def _steps(dimensions: int) -> list[int]:
    """Build the transition table: (state, corner) -> curve position * num_states + next state.

    A state is the corner at which the curve enters a cube and the axis along which it leaves.
    """
    num_corners = 2**dimensions
    gray_codes = [position ^ (position >> 1) for position in range(num_corners)]

    def rotate_left(corner: int, shift: int) -> int:
        shift %= dimensions
        return (corner << shift | corner >> (dimensions - shift)) % num_corners

    transitions = []
    for entry, axis, corner in product(
        range(num_corners), range(dimensions), range(num_corners)
    ):
        position = gray_codes.index(rotate_left(corner ^ entry, -(axis + 1)))
        subcube_entry = gray_codes[(position - 1) & ~1] if position else 0
        odd_position = (position - 1) | 1
        subcube_axis = (
            (odd_position ^ (odd_position + 1)).bit_length() - 1 if position else 0
        )
        next_entry = entry ^ rotate_left(subcube_entry, axis + 1)
        next_axis = (axis + subcube_axis + 1) % dimensions
        transitions.append(
            (position * num_corners + next_entry) * dimensions + next_axis
        )
    return transitions
