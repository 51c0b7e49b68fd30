"""Joining a block of sets by Jaccard similarity with a prefix tree.

Sets are stored with their members in one global order, so sets that begin alike
share a path. A probe walks the tree and counts, edge by edge, how many members
it shares; sets below an edge inherit that count. A subtree is left as soon as the
members still to come, on either side, cannot lift the count to what is needed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def needed(n: int, m: int, percent: int) -> int:
    """Smallest overlap at which sets of ``n`` and ``m`` members are ``percent`` % similar."""
    return -(-percent * (n + m) // (100 + percent))


@dataclass
class Node:
    members: int  # of the edge into this node, as a bit set
    last: int     # smallest member number on the path so far; later ones are smaller
    tail: int = 0                # most members that any set below still has to come
    least: int = 1 << 62         # size of the smallest set below
    most: int = 0                # size of the largest set below
    waiting: int = 0             # sets below that still have to be compared
    ends: list[int] = field(default_factory=list)      # sets that end here
    children: list[Node] = field(default_factory=list)


def bits(members: np.ndarray, width: int) -> int:
    flags = np.zeros(width, np.uint8)
    flags[members] = 1
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


class PrefixTree:
    """A path-compressed tree over sets given as falling member numbers below ``width``."""

    def __init__(self, sets: list[np.ndarray], sizes: list[int], width: int):
        self.root = Node(0, width)
        self.paths: list[list[Node]] = [[] for _ in sets]
        order = sorted(range(len(sets)), key=lambda i: (width - sets[i]).astype(">u4").tobytes())
        path, depths, before = [self.root], [0], None
        for i in order:
            members, shared = sets[i], 0
            if before is not None:
                n = min(len(before), len(members))
                differ = np.flatnonzero(before[:n] != members[:n])
                shared = int(differ[0]) if len(differ) else n
            while depths[-1] > shared:
                node, depth = path.pop(), depths.pop()
                if depths[-1] < shared:  # the sets part inside this edge: cut it in two
                    cut = before[depths[-1]:shared]
                    upper = Node(bits(cut, width), int(cut[-1]))
                    upper.children.append(node)
                    node.members ^= upper.members
                    siblings = path[-1].children
                    siblings[siblings.index(node)] = upper
                    path.append(upper)
                    depths.append(shared)
            if shared < len(members):
                leaf = Node(bits(members[shared:], width), int(members[-1]))
                path[-1].children.append(leaf)
                path.append(leaf)
                depths.append(len(members))
            path[-1].ends.append(i)
            before = members
        self._finish(sets, sizes)

    def _finish(self, sets: list[np.ndarray], sizes: list[int]) -> None:
        """Give every node what the bounds need to know of the sets below it."""
        stack, depth = [(self.root, [self.root], 0)], 0
        while stack:
            node, path, depth = stack.pop()
            for i in node.ends:
                self.paths[i] = path
                for above in path:
                    above.waiting += 1
                    above.least = min(above.least, sizes[i])
                    above.most = max(above.most, sizes[i])
            for child in node.children:
                stack.append((child, [*path, child], depth + child.members.bit_count()))
        for i, path in enumerate(self.paths):
            done = 0
            for node in path:
                done += node.members.bit_count()
                node.tail = max(node.tail, len(sets[i]) - done)

    def remove(self, i: int) -> None:
        for node in self.paths[i]:
            node.waiting -= 1

    def similar(self, members: np.ndarray, size: int, width: int, percent: int):
        """Sets at least ``percent`` % similar to the probe, as (set number, overlap)."""
        own = bits(members, width)
        below = np.zeros(width + 1, np.int64)  # the probe's members under each number
        below[members + 1] = 1
        below = np.cumsum(below)
        stack = [(self.root, 0)]
        while stack:
            node, overlap = stack.pop()
            if not node.waiting or 100 * node.most < percent * size or 100 * size < percent * node.least:
                continue
            overlap += (own & node.members).bit_count()
            if overlap + min(node.tail, int(below[node.last])) < needed(size, node.least, percent):
                continue
            for i in node.ends:
                yield i, overlap
            stack.extend((child, overlap) for child in node.children)


def spanning_links(ids: list[int], sets: list[np.ndarray], sizes: list[int], side: list[int],
                   percent: int) -> list[tuple[int, int]]:
    """Links that connect the same documents as all links of at least ``percent`` % similarity do.

    ``sets`` hold members in rising global order; ``sizes`` count all members,
    those that no other document has included. Where ``side`` holds two values,
    only sets of different sides are compared. Of links within a group that is
    already connected none is returned, so there are fewer links than documents.
    """
    numbers, flat = np.unique(np.concatenate(sets), return_inverse=True)
    width = len(numbers)
    cuts = np.cumsum([len(s) for s in sets])[:-1]
    falling = [s[::-1] for s in np.split(flat.astype(np.int64), cuts)]
    two_sided = len(set(side)) == 2
    stored = [i for i in range(len(ids)) if not two_sided or side[i] == min(side)]
    tree = PrefixTree([falling[i] for i in stored], [sizes[i] for i in stored], width)
    place = {i: k for k, i in enumerate(stored)}
    group = list(range(len(ids)))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    links = []
    for i in range(len(ids)):
        if two_sided and i in place:
            continue
        if i in place:
            tree.remove(place[i])  # every pair once
        for k, overlap in tree.similar(falling[i], sizes[i], width, percent):
            j = stored[k]
            if j <= i and not two_sided:
                continue
            if 100 * overlap >= percent * (sizes[i] + sizes[j] - overlap) and root(i) != root(j):
                group[root(i)] = root(j)
                links.append((ids[i], ids[j]))
    return links
