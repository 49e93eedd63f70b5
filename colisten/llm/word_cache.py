"""Results per word, kept while the words are in use."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable


class WordCache:
    """What ``compute`` gives for each word; only words not used lately are forgotten.

    ``compute`` takes a list of words and returns their results in order.  At
    most about twice ``limit`` words are held, plus those of one call.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int):
        self.compute, self.limit = compute, limit
        self.recent: dict[Hashable, object] = {}
        self.older: dict[Hashable, object] = {}

    def results(self, words: set) -> dict:
        """A dict that holds at least the results of ``words``."""
        if len(self.recent) > self.limit:
            self.recent, self.older = {}, self.recent
        new = []
        for word in words.difference(self.recent):
            if word in self.older:
                self.recent[word] = self.older[word]
            else:
                new.append(word)
        self.recent.update(zip(new, self.compute(new)))
        return self.recent
