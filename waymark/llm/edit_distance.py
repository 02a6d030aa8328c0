"""Banded bit-parallel edit distance (Hyyrö, 2003) as a Spark expression.

An alignment with at most k edits stays within k diagonals of the main diagonal. The deltas between adjacent
cells in that band fit into two integer bit vectors, so each character takes only a few integer operations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _let(body: str, **bindings: str) -> str:
    """Build SQL that evaluates each binding once, in order, then `body`. Bindings may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _common_affix_length_sql(side: str, a: str, b: str, limit: str) -> str:
    """Build SQL that binary searches for the common prefix ('left') or suffix ('right') length, up to `limit`."""
    next_len = "_same + shiftleft(1, _bit)"
    step = f"IF({next_len} <= {limit} AND {side}({a}, {next_len}) = {side}({b}, {next_len}), {next_len}, _same)"
    return f"aggregate(sequence(int(log2({limit} + 1)), 0, -1), 0, (_same, _bit) -> {step})"


def _banded_distance_sql(max_edits: int) -> str:
    """Build SQL for the edit distance between the character arrays `_x` and `_y`.

    If the distance exceeds `max_edits`, the result is only guaranteed to exceed it too. At column j, bit i represents
    row j - max_edits + i. `rises` and `falls` mark cells with a vertical delta of +1 and -1, and `edits` is the value
    on the diagonal that ends in the last cell.
    """
    width = 2 * max_edits + 1
    band_mask = 2**width - 1
    pad_mask = 2**max_edits - 1
    match_bits = [
        f"IF(get(_x, _j + {bit - max_edits}) = _y[_j], {2**bit}L, 0L)"
        for bit in range(width)
    ]
    step = _let(
        f"""struct(
            (_level & _s.rises | ~(shiftright(_level, 1) | _grows)) & {band_mask} AS rises,
            shiftright(_level, 1) & _grows AS falls,
            _s.edits + 1 - getbit(_level, {max_edits} + size(_x) - size(_y)) AS edits)""",
        _equal=" | ".join(match_bits),
        _level=f"(((_equal & _s.rises) + _s.rises) ^ _s.rises | _equal | _s.falls) & {band_mask}",
        _grows="_s.falls | ~(_level | _s.rises)",
    )
    initial = f"struct({band_mask - pad_mask}L AS rises, {pad_mask}L AS falls, abs(size(_x) - size(_y)) AS edits)"
    return f"aggregate(sequence(0, size(_y) - 1), {initial}, (_s, _j) -> IF(_s.edits > {max_edits}, _s, {step})).edits"


def is_within_edit_distance(
    a: str, b: str, max_edits: int, limit_expr: str | None = None
) -> Column:
    """Check whether the Levenshtein distance between text columns `a` and `b` is at most `max_edits`.

    The common prefix and suffix are skipped. The result is false if either text is null. The optional SQL expression
    `limit_expr` sets a per-row limit of up to `max_edits`.
    """
    if not 0 <= max_edits <= 30:
        raise ValueError(
            "The band must fit into 64 bits, so max_edits must be from 0 to 30"
        )
    # Prepend the same sentinel to both texts so the arrays are never empty. This does not change the distance.
    trimmed_chars = (
        "split('^' || substr({0}, _head + 1, length({0}) - _head - _tail), '')"
    )
    within_limit = _let(
        f"{_banded_distance_sql(max_edits)} <= {limit_expr or max_edits}",
        _shorter=f"least(length({a}), length({b}))",
        _head=_common_affix_length_sql("left", a, b, "_shorter"),
        _tail=_common_affix_length_sql("right", a, b, "_shorter - _head"),
        _x=trimmed_chars.format(a),
        _y=trimmed_chars.format(b),
    )
    return F.expr(
        f"IF(abs(length({a}) - length({b})) <= {max_edits}, {within_limit}, false)"
    )
