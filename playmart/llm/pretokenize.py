r"""Pre-tokenize texts for byte-level BPE without a regex engine.

BPE merges only within a piece. The pieces are the matches of GPT-2's pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A small finite-state machine runs over character classes. Whether a character starts a piece depends
on the previous state, its class and the next character's class. The states are not computed
sequentially: each class defines a transition function, and function composition is associative, so
a vectorized prefix scan computes all states at once.
"""

from __future__ import annotations

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class _CharClass(IntEnum):
    """Character classes that the pattern distinguishes. The first five are letters."""

    LETTER = 0
    S_T_M_D = 1
    R_V = 2
    L = 3
    E = 4
    NUMBER = 5
    SYMBOL = 6
    APOSTROPHE = 7
    SPACE = 8
    OTHER_SPACE = 9
    END_OF_TEXT = 10


class _State(IntEnum):
    """State after reading a character. ``CLOSED`` is the start of a text or a contraction's end."""

    CLOSED = 0
    LETTERS = 1
    NUMBERS = 2
    SYMBOLS = 3
    SPACE = 4
    OTHER_SPACE = 5
    OPENING_APOSTROPHE = 6
    WANTS_E = 7
    WANTS_L = 8


# Characters with Unicode's White_Space property, excluding the plain space.
_OTHER_SPACES = "\t\n\v\f\r\x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
_WHITESPACE_STATES = {
    _CharClass.SPACE: _State.SPACE,
    _CharClass.OTHER_SPACE: _State.OTHER_SPACE,
}
_CONTRACTION_TRANSITIONS = {
    (_State.OPENING_APOSTROPHE, _CharClass.S_T_M_D): _State.CLOSED,
    (_State.OPENING_APOSTROPHE, _CharClass.R_V): _State.WANTS_E,
    (_State.OPENING_APOSTROPHE, _CharClass.L): _State.WANTS_L,
    (_State.WANTS_E, _CharClass.E): _State.CLOSED,
    (_State.WANTS_L, _CharClass.L): _State.CLOSED,
}
_SYMBOL_ACCEPTING_STATES = (_State.SPACE, _State.SYMBOLS, _State.OPENING_APOSTROPHE)
_LOOKUP_BATCH_SIZE = 2**14


def piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return each piece's byte offset in the concatenated UTF-8 ``data``, then ``len(data)``."""
    if not len(data):
        return np.zeros(1, np.int64)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    classes = _batched_lookup(_build_char_class_table(), code_points)
    char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    text_starts = np.searchsorted(char_offsets, text_offsets[text_offsets < len(data)])

    prev_states = np.roll(_scan_states(classes, text_starts), 1).astype(np.uint16)
    prev_states[text_starts] = _State.CLOSED
    next_classes = np.roll(classes, -1)
    next_classes[text_starts - 1] = _CharClass.END_OF_TEXT
    is_start = _batched_lookup(
        _build_start_table(),
        (prev_states * len(_CharClass) + classes) * len(_CharClass) + next_classes,
    )
    return np.append(char_offsets[np.flatnonzero(is_start)], len(data))


def _batched_lookup(table: np.ndarray, indexes: np.ndarray) -> np.ndarray:
    """Compute ``table[indexes]`` in batches, since NumPy first upcasts all indexes to 64 bits."""
    result = np.empty(len(indexes), table.dtype)
    for start in range(0, len(indexes), _LOOKUP_BATCH_SIZE):
        batch = slice(start, start + _LOOKUP_BATCH_SIZE)
        result[batch] = table.take(indexes[batch])
    return result


def _scan_states(classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the state after each character, using a doubling prefix scan of transition functions.

    A position is resolved once its function is constant, which most are from the start.
    """
    class_to_function, composition_table = _build_transition_monoid()
    function_ids = _batched_lookup(class_to_function, classes)
    function_ids[text_starts] = composition_table[
        _State.CLOSED, function_ids[text_starts]
    ]
    pending = np.flatnonzero(function_ids >= len(_State))
    stride = 1
    while len(pending):
        composed = composition_table[
            function_ids[pending - stride], function_ids[pending]
        ]
        function_ids[pending] = composed
        pending = pending[composed >= len(_State)]
        stride = 2 * stride
    return function_ids


def _next_state(state: _State, char_class: _CharClass) -> _State:
    if char_class <= _CharClass.E:
        return _CONTRACTION_TRANSITIONS.get((state, char_class), _State.LETTERS)
    if char_class == _CharClass.NUMBER:
        return _State.NUMBERS
    if char_class == _CharClass.APOSTROPHE and state not in _SYMBOL_ACCEPTING_STATES:
        return _State.OPENING_APOSTROPHE
    return _WHITESPACE_STATES.get(char_class, _State.SYMBOLS)


def _starts_piece(
    state: _State, char_class: _CharClass, next_class: _CharClass
) -> bool:
    if char_class in _WHITESPACE_STATES:
        # The last character of a whitespace run is split off, unless it ends the text.
        return state not in _WHITESPACE_STATES.values() or next_class < _CharClass.SPACE
    if char_class == _CharClass.NUMBER:
        return state not in (_State.SPACE, _State.NUMBERS)
    if char_class > _CharClass.E:
        return state not in _SYMBOL_ACCEPTING_STATES
    if state == _State.OPENING_APOSTROPHE:
        new_state = _next_state(state, char_class)
        return _State.CLOSED not in (new_state, _next_state(new_state, next_class))
    return state not in (_State.SPACE, _State.LETTERS, _State.WANTS_E, _State.WANTS_L)


@cache
def _build_transition_monoid() -> tuple[np.ndarray, np.ndarray]:
    """Return each class's transition function id and the composition table.

    Entry ``[a, b]`` is the id of the function that applies ``a`` and then ``b``. Constant functions
    come first, so a constant function's id equals the state it returns.
    """

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    transitions = [
        tuple(_next_state(state, char_class) for state in _State)
        for char_class in _CharClass
    ]
    functions = list(
        dict.fromkeys([*((state,) * len(_State) for state in _State), *transitions])
    )
    while new_functions := {
        compose(f, t) for f in functions for t in transitions
    } - set(functions):
        functions += sorted(new_functions)
    composition_table = [
        [functions.index(compose(a, b)) for b in functions] for a in functions
    ]
    return np.array([functions.index(t) for t in transitions], np.uint8), np.array(
        composition_table, np.uint8
    )


@cache
def _build_start_table() -> np.ndarray:
    return np.array(
        [_starts_piece(s, c, n) for s in _State for c in _CharClass for n in _CharClass]
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Map every code point to its class using Arrow's Unicode tables (newer than Python's)."""
    table = np.full(sys.maxunicode + 1, _CharClass.SYMBOL, np.uint8)
    for code_points in np.array_split(np.r_[:0xD800, 0xE000 : len(table)], 32):
        chars = pa.array(list(map(chr, code_points.tolist())))
        table[code_points[np.flatnonzero(pc.utf8_is_alpha(chars))]] = _CharClass.LETTER
        table[code_points[np.flatnonzero(pc.utf8_is_numeric(chars))]] = (
            _CharClass.NUMBER
        )
    overrides = {
        "stmd": _CharClass.S_T_M_D,
        "rv": _CharClass.R_V,
        "l": _CharClass.L,
        "e": _CharClass.E,
        "'": _CharClass.APOSTROPHE,
        " ": _CharClass.SPACE,
        _OTHER_SPACES: _CharClass.OTHER_SPACE,
    }
    for chars, char_class in overrides.items():
        table[list(map(ord, chars))] = char_class
    return table
