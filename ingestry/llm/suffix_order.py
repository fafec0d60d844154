"""Ordering byte strings by deep-shallow sorting.

A multikey quicksort orders the strings by their first bytes, several at a
time, and stops at a shallow depth.  The groups that still agree there have
long common prefixes; comparing their bytes again and again would be slow, so
each is ordered by a blind trie, which looks at a string once per branch and
compares it in full with one other string only.
"""

from __future__ import annotations

import os

import numpy as np

#: Bytes ordered by the quicksort before blind tries take over.
SHALLOW = 16
_STEP = 8


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two strings share."""
    if a == b:
        return len(a)
    size = min(len(a), len(b))
    low = 0
    while size - low > 16:
        half = (low + size) // 2
        if a[low:half] == b[low:half]:
            low = half
        else:
            size = half
    return low + len(os.path.commonprefix((a[low:size], b[low:size])))


def blind_trie_order(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """(order, prefixes): positions of `strings` in byte order, and what each
    shares with the one before it (0 for the first).  Equal strings stay in
    the order given; a string sorts before its own extensions.

    A node is [depth, {next byte: child}, some string below it]; a leaf is a
    list of equal strings.  -1 stands for the end of a string.
    """
    root: list = [0, {}, 0]
    for i, text in enumerate(strings):
        size = len(text)
        node = root
        while len(node) == 3 and node[1]:
            child = node[1].get(text[node[0]] if node[0] < size else -1)
            if child is None:
                break
            node = child
        other = node[2] if len(node) == 3 else node[0][0]
        if i == 0:
            root[1][text[0] if size else -1] = [[i]]
            continue
        shared = common_prefix(text, strings[other])
        if shared == size == len(strings[other]):
            # The blind walk ends at the leaf of an equal string.
            while len(node) == 3:
                node = node[1][text[node[0]] if node[0] < size else -1]
            node[0].append(i)
            continue
        parent, key, node = None, None, root
        while len(node) == 3 and node[0] < shared:
            parent, key = node, text[node[0]]
            node = node[1][key]
        mine = text[shared] if shared < size else -1
        if len(node) == 3 and node[0] == shared:
            node[1][mine] = [[i]]
        else:
            theirs = strings[other]
            parent[1][key] = [shared, {mine: [[i]], theirs[shared] if shared < len(theirs) else -1: node}, other]
    order: list[int] = []
    prefixes: list[int] = []
    stack: list[tuple[list, int]] = [(root, 0)]
    while stack:
        node, before = stack.pop()
        if len(node) == 3:
            children = [node[1][key] for key in sorted(node[1])]
            stack += [(child, node[0]) for child in children[:0:-1]]
            stack += [(child, before) for child in children[:1]]
        else:
            equal = node[0]
            order += equal
            prefixes += [before] + [len(strings[equal[0]])] * (len(equal) - 1)
    return order, prefixes


def deep_shallow_order(strings: list[bytes], shallow: int = SHALLOW) -> tuple[np.ndarray, np.ndarray]:
    """(order, prefixes) as in `blind_trie_order`, for any number of strings."""
    count = len(strings)
    order = np.arange(count)
    if not count:
        return order, np.zeros(0, np.int64)
    depth = -(-shallow // _STEP) * _STEP
    head = np.frombuffer(b"".join(x[:depth].ljust(depth, b"\0") for x in strings), ">u8").reshape(count, -1)
    # Each pass splits the groups that agree so far by their next bytes.
    group = np.zeros(count, np.int64)
    for step in range(depth // _STEP):
        key = head[order, step]
        inside = np.lexsort((key, group))
        order, key, group = order[inside], key[inside], group[inside]
        new = np.r_[True, (group[1:] != group[:-1]) | (key[1:] != key[:-1])]
        group = np.cumsum(new) - 1
    begins = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]).tolist()
    prefixes = np.zeros(count, np.int64)
    for begin, end in zip(begins, begins[1:] + [count]):
        if end - begin > 1:
            members = np.sort(order[begin:end])
            inner, shared = blind_trie_order([strings[i] for i in members])
            order[begin:end] = members[inner]
            prefixes[begin:end] = shared
        if begin:
            prefixes[begin] = common_prefix(strings[order[begin - 1]], strings[order[begin]])
    return order, prefixes
