"""A memory-bounded radix (Patricia) trie that tracks a minimum id and row count per byte string."""

from collections.abc import Iterator

from tallyhouse.llm.batches import common_prefix_length

# (key, minimum id, row count)
Entry = tuple[bytes, int | None, int]

_BYTES_PER_NODE = 240


class _Node:
    """A trie node with incoming edge ``label``. It is terminal if ``count`` is positive."""

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.owner: int | None = None
        self.count = 0


class RadixTrie:
    """A prefix-compressed set of byte strings. ``size`` is its estimated memory usage in bytes."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self._spilled_from: bytes | None = None
        self.size = 0

    def add(self, key: bytes, doc_id: int | None, count: int) -> None:
        """Add ``count`` rows for ``key``, keeping the minimum non-null id, if any, as ``owner``."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = _Node(key[depth:])
                self.size += _BYTES_PER_NODE + len(child.label)
            elif not key.startswith(child.label, depth):
                prefix_length = common_prefix_length(
                    child.label, key[depth : depth + len(child.label)]
                )
                child = self._split(child, prefix_length)
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
        node.count += count
        if doc_id is not None and (node.owner is None or doc_id < node.owner):
            node.owner = doc_id

    def _split(self, node: _Node, length: int) -> _Node:
        """Split the edge into ``node`` after ``length`` bytes and return the new parent."""
        parent = _Node(node.label[:length])
        node.label = node.label[length:]
        parent.children[node.label[0]] = node
        self.size += _BYTES_PER_NODE
        return parent

    def spill(self, target_size: int) -> Iterator[Entry]:
        """Evict subtrees and yield their entries until the trie fits in ``target_size``.

        The lexicographically largest subtrees are evicted first. At least one key always remains.
        """
        node, prefix = self._root, b""
        while self.size > target_size and node.children:
            branch = max(node.children)
            if len(node.children) == 1 and not node.count:
                node = node.children[branch]
                prefix += node.label
            else:
                self._spilled_from = prefix + bytes([branch])
                yield from self._release(node.children.pop(branch), prefix)

    def has_spilled(self, key: bytes) -> bool:
        """Return whether ``key`` falls in the spilled key range."""
        return self._spilled_from is not None and key >= self._spilled_from

    def drain(self) -> Iterator[Entry]:
        """Remove and yield all entries."""
        root, self._root = self._root, _Node(b"")
        yield from self._release(root, b"")
        self.size = 0

    def _release(self, subtree: _Node, prefix: bytes) -> Iterator[Entry]:
        stack = [(subtree, prefix)]
        while stack:
            node, parent_key = stack.pop()
            key = parent_key + node.label
            self.size -= _BYTES_PER_NODE + len(node.label)
            stack.extend((child, key) for child in node.children.values())
            if node.count:
                yield key, node.owner, node.count
