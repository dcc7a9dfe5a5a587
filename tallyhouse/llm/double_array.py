"""Double-array trie for byte strings (Aoe, 1989)."""

from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

ROOT, NONE = 0, -1


class DoubleArray(NamedTuple):
    """Trie where node `n` transitions to `base[n] + b` on byte `b` if `check[base[n] + b] == n`.

    `value[n]` is the value of the key ending at node `n`, or `NONE`. The arrays are padded so that
    looking up any byte from any node stays in bounds.
    """

    base: list[int]
    check: list[int]
    value: list[int]


def build_double_array(values: Mapping[bytes, int]) -> DoubleArray:
    """Build the trie, assigning each node the first base where all its child slots are free."""
    base, check, value = {}, {}, {}
    used = bytearray(b"\1" * 256 + bytes(512))
    # Branching nodes rarely fit earlier gaps, so their search resumes at the last one's slot.
    search_from = {False: 0, True: 0}
    stack = [(ROOT, 0, sorted(values))]
    while stack:
        node, depth, keys = stack.pop()
        if keys and len(keys[0]) == depth:
            value[node] = values[keys.pop(0)]
        children = {
            byte: list(group) for byte, group in groupby(keys, lambda key: key[depth])
        }
        if not children:
            continue
        min_byte, is_branching = min(children), len(children) > 1
        slot = used.index(0, search_from[is_branching])
        while any(used[slot - min_byte + byte] for byte in children):
            slot = used.index(0, slot + 1)
        base[node], search_from[is_branching] = slot - min_byte, slot
        used.extend(bytes(max(0, slot + 768 - len(used))))
        for byte, child_keys in children.items():
            child = base[node] + byte
            used[child], check[child] = 1, node
            stack.append((child, depth + 1, child_keys))

    def to_dense(entries: dict[int, int], default: int) -> list[int]:
        return [entries.get(slot, default) for slot in range(len(used))]

    return DoubleArray(to_dense(base, 0), to_dense(check, NONE), to_dense(value, NONE))
