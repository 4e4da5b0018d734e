"""A weighted grammar in Chomsky normal form whose derivations are repairs, and its CYK parser.

The role initials of a well-formed conversation match ``(s?(ua)+)?``. Each nonterminal is a *shape*:
the first and last role initial of a repaired span of rows. Terminal rules keep a row, reassign its
role or delete it, binary rules combine two shapes with a valid role transition, and insertions
derive the empty span. Every span of a well-formed conversation has a shape, so the cells of two
adjacent spans can be merged regardless of the split point.

Each insertion is attached to the following row. This ensures that no audit of a span is a prefix of
another, so the minimum (cost, audit) of a span can be built from the minima of its subspans.
"""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from itertools import batched, product

LEGAL_PAIRS = ("su", "ua", "au")
SHAPES = ("", "ss", "su", "sa", "uu", "ua", "au", "aa")
WELL_FORMED = tuple(map(SHAPES.index, ("", "ua", "sa")))
# Each rule is a (parent, left, right) tuple of shape indices.
RULES = tuple(
    tuple(map(SHAPES.index, ((left + right)[:1] + (left + right)[-1:], left, right)))
    for left, right in product(SHAPES, repeat=2)
    if not left or not right or left[-1] + right[0] in LEGAL_PAIRS
)

# A row's terminal is its role initial (uppercase if truncated), or UNUSABLE if it must be deleted.
ROLE_INITIALS = "sua"
OTHER_ROLE = "o"
UNUSABLE = "-"

# The chart holds all spans within a block of this many rows. Longer spans are merged from blocks.
BLOCK_ROWS = 8
MAX_CACHED_CELLS = 20_000

# (cost, audit, trace): the audit has one letter per edit, and the trace encodes each part's result.
Entry = tuple[int, str, str]
# A span's minimum-cost entry for each shape, or None if that shape cannot be derived.
Cell = list[Entry | None]


@dataclass(frozen=True)
class EditCosts:
    """Per-edit costs and the penalty for retaining a truncated row. Keeping other rows is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something"
            )


class RepairParser:
    """CYK parser that caches chart cells by terminal sequence for reuse across conversations.

    An entry's trace holds the role initial resulting from each edit, or ``UNUSABLE`` for a deletion.
    """

    def __init__(self, costs: EditCosts) -> None:
        self._insertions = _insertion_closure(costs.insert)
        roles = ROLE_INITIALS + OTHER_ROLE
        self._terminals = {
            symbol: _derive([(self._insertions, _terminal_cell(symbol, costs))])
            for symbol in roles + roles.upper() + UNUSABLE
        }
        self._chart = dict(self._terminals)

    def cheapest(self, terminals: str) -> Entry:
        """Return the minimum-cost repair for a complete conversation."""
        cell = self.cell(terminals, is_last=True)
        return min(cell[shape] for shape in WELL_FORMED if cell[shape])

    def cell(self, terminals: str, is_last: bool) -> Cell:
        """Compute a span's chart cell. Only a conversation's last span may end in insertions."""
        cells = [
            self._block("".join(block)) for block in batched(terminals, BLOCK_ROWS)
        ]
        return _merge_cells([*cells, self._insertions] if is_last else cells)

    def _block(self, terminals: str) -> Cell:
        if len(self._chart) > MAX_CACHED_CELLS:
            self._chart = dict(self._terminals)
        chart = self._chart
        for length in range(2, len(terminals) + 1):
            for start in range(len(terminals) - length + 1):
                span = terminals[start : start + length]
                if span not in chart:
                    split_points = range(1, length)
                    chart[span] = _derive(
                        (chart[span[:split]], chart[span[split:]])
                        for split in split_points
                    )
        return chart[terminals]


def summary_cell(cells: Sequence[Cell]) -> Cell:
    """Merge the cells of consecutive spans, using one character per span in audits and traces.

    Each audit is replaced by its rank within the span's cell, which preserves sort order, and each
    trace by its shape index. This keeps cell size independent of the number of underlying rows.
    """

    def compact_cell(cell: Cell) -> Cell:
        audits = sorted({entry[1] for entry in cell if entry})
        return [
            entry and (entry[0], str(audits.index(entry[1])), str(shape))
            for shape, entry in enumerate(cell)
        ]

    return _merge_cells([compact_cell(cell) for cell in cells])


def _terminal_cell(symbol: str, costs: EditCosts) -> Cell:
    entries = {"": (costs.delete, "D", UNUSABLE)}
    if symbol != UNUSABLE:
        role_initial = symbol.lower()
        truncation_penalty = costs.truncated * symbol.isupper()
        entries |= {
            2 * role: (costs.rerole + truncation_penalty, "R", role) for role in "ua"
        }
        entries[2 * role_initial] = (truncation_penalty, "K", role_initial)
    return _cell_from_entries(entries)


def _insertion_closure(cost: int) -> Cell:
    """Compute the empty span's cell by combining single insertions until reaching a fixed point."""
    cell = _cell_from_entries(
        {"": (0, "", ""), "uu": (cost, "I", "u"), "aa": (cost, "I", "a")}
    )
    while (next_cell := _derive([(cell, cell)])) != cell:
        cell = next_cell
    return cell


def _merge_cells(cells: Sequence[Cell]) -> Cell:
    """Merge the cells of consecutive spans using a pairwise tree reduction."""
    while len(cells) > 1:
        cells = [
            _derive([pair]) if len(pair) == 2 else pair[0] for pair in batched(cells, 2)
        ]
    return cells[0] if cells else _cell_from_entries({"": (0, "", "")})


def _derive(splits: Iterable[tuple[Cell, Cell]]) -> Cell:
    """Return each shape's minimum-cost entry over all binary rules and the given span splits."""
    cell = _cell_from_entries({})
    for left_cell, right_cell in splits:
        for parent_shape, left_shape, right_shape in RULES:
            left = left_cell[left_shape]
            right = right_cell[right_shape]
            best = cell[parent_shape]
            if left and right and (not best or left[0] + right[0] <= best[0]):
                entry = (left[0] + right[0], left[1] + right[1], left[2] + right[2])
                if not best or entry < best:
                    cell[parent_shape] = entry
    return cell


def _cell_from_entries(entries: dict[str, Entry]) -> Cell:
    return [entries.get(shape) for shape in SHAPES]
