"""Compressed tries of whole texts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any


def common_length(left: bytes, right: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        if left[low:middle] == right[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """The bytes that lead here from the parent, the children by their first
    byte, and what the terminal holds, if a text ends here."""

    __slots__ = ("label", "children", "least", "held")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, Node] = {}
        self.least: int | None = None
        self.held: list[Any] = []


class TextTrie:
    """Texts with the smallest id of each, and the entries that carry that id."""

    def __init__(self) -> None:
        self.root = Node(b"")
        self.bytes = 0

    def terminal(self, text: bytes) -> Node:
        """The node at which ``text`` ends; made if it is new."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = Node(text[at:])
                node.children[text[at]] = child
                self.bytes += len(child.label)
                return child
            if not text.startswith(child.label, at):
                upper = Node(child.label[: common_length(child.label, text[at : at + len(child.label)])])
                child.label = child.label[len(upper.label) :]
                upper.children[child.label[0]] = child
                node.children[text[at]] = child = upper
            at += len(child.label)
            node = child
        return node

    def insert(self, text: bytes, key: int, entry: Any) -> list[Any]:
        """Add an entry and return those known now to repeat a text of a
        smaller key: the new one, or all that the terminal held before."""
        node = self.terminal(text)
        if node.least is None or key == node.least:
            node.least = key
            node.held.append(entry)
            return []
        if key > node.least:
            return [entry]
        beaten, node.least, node.held = node.held, key, [entry]
        return beaten

    def traverse(self) -> Iterator[tuple[bytes, list[Any]]]:
        """Every text with the entries of its smallest key, in no set order."""
        waiting = [(self.root, b"")]
        while waiting:
            node, before = waiting.pop()
            text = before + node.label
            if node.held:
                yield text, node.held
            waiting += [(child, text) for child in node.children.values()]
