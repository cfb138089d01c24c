"""Synthetic text for the corpus tests."""

import random
import string

from tests.support import make_df


class RandomTextGenerator(random.Random):
    """Seeded random word generator, with a vocabulary large enough to avoid accidental overlap between texts."""

    def words(self, count):
        return [
            "".join(self.choices(string.ascii_lowercase, k=8)) for _ in range(count)
        ]

    def text(self, count):
        return " ".join(self.words(count))

    def substituted(self, words, positions):
        return [
            self.text(1) if pos in positions else word for pos, word in enumerate(words)
        ]


def documents(spark, texts):
    """Build a documents DataFrame from (doc_id, text) tuples, or from plain texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, "doc_id long, text string", rows)


def reference_components(ids, edges):
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in ids}
