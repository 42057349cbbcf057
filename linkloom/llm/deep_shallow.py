"""Deep-shallow sorting of byte strings: quicksort while prefixes differ early, a blind trie for the rest."""

from __future__ import annotations

WORD_BYTES = 8


def shared_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two strings have in common."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differing.bit_length() + 7) // 8


class BlindTrie:
    """A trie that holds only the places where its strings part.

    A new string descends by the bytes at those places alone, is compared with
    the one string it arrives at, and branches off where the two differ.
    """

    END = -1  # the "byte" after a string's last; it sorts first

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.root: tuple | list | None = None  # an inner node is (depth, {byte: node}), a leaf a list of equal strings

    def byte(self, item: int, depth: int) -> int:
        string = self.strings[item]
        return string[depth] if depth < len(string) else self.END

    def add(self, item: int) -> None:
        node = self.root
        if node is None:
            self.root = [item]
            return
        while isinstance(node, tuple):
            node = node[1].get(self.byte(item, node[0])) or next(iter(node[1].values()))
        met = node[0]
        depth = shared_prefix(self.strings[item], self.strings[met])
        if depth == len(self.strings[item]) == len(self.strings[met]):
            node.append(item)
            return
        above, node = None, self.root
        while isinstance(node, tuple) and node[0] < depth:
            above, node = node, node[1][self.byte(item, node[0])]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][self.byte(item, depth)] = [item]
            return
        fork = (depth, {self.byte(met, depth): node, self.byte(item, depth): [item]})
        if above is None:
            self.root = fork
        else:
            above[1][self.byte(item, above[0])] = fork

    def order(self) -> list[int]:
        found, stack = [], [self.root]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack.extend(node[1][byte] for byte in sorted(node[1], reverse=True))
            elif node:
                found.extend(node)
        return found


def deep_shallow_sort(strings: list[bytes], shallow: int = 24) -> tuple[list[int], list[int]]:
    """The order of ``strings``, and what each has in common with the one before it.

    Multikey quicksort on words of eight bytes parts strings that differ within
    ``shallow`` bytes; groups that are still equal there go through a blind trie,
    which never compares their long common part again and again.
    """
    order: list[int] = []
    stack = [(list(range(len(strings))), 0)]
    while stack:
        items, depth = stack.pop()
        if len(items) < 2:
            order.extend(items)
        elif depth >= shallow:
            trie = BlindTrie(strings)
            for item in items:
                trie.add(item)
            order.extend(trie.order())
        else:
            words = [strings[i][depth : depth + WORD_BYTES] for i in items]
            pivot = words[len(words) // 2]
            # A word cut short by the end of its string can equal no longer one, so its group is sorted as it is.
            deeper = depth + WORD_BYTES if len(pivot) == WORD_BYTES else shallow
            stack.append(([i for i, w in zip(items, words) if w > pivot], depth))
            stack.append(([i for i, w in zip(items, words) if w == pivot], deeper))
            stack.append(([i for i, w in zip(items, words) if w < pivot], depth))
    return order, [0, *(shared_prefix(strings[a], strings[b]) for a, b in zip(order, order[1:]))][: len(order)]
