"""All runs of words of some texts in one small graph."""

from __future__ import annotations


class SuffixAutomaton:
    """Accepts every run of words of the texts added to it.

    A state stands for runs that end at the same places; its ``link`` leads to the longest of
    their endings that also occurs elsewhere.  The size grows in line with the texts.
    """

    def __init__(self) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, words: list[str]) -> None:
        """Add a text, a word at a time."""
        state = 0
        for word in words:
            state = self._extend(state, word)

    def _extend(self, last: int, word: str) -> int:
        known = self.next[last].get(word)
        if known is not None:  # another text went this way
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[state] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return state

    def _split(self, last: int, word: str, known: int) -> int:
        """Set the runs of ``known`` that continue ``last`` apart from its longer ones."""
        state = self._state(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = state
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def _state(self, following: dict[str, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def matches(self, words: list[str]) -> list[int]:
        """For each word the length of the longest run ending there that the texts hold."""
        state, length, out = 0, 0, []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            out.append(length)
        return out
