"""The ids of a single word by dynamic programming over its prefixes, in time that grows with its length only.

Merging the lowest-ranked pair first leaves every prefix of a word with exactly one last token.  An automaton over
the vocabulary lists the tokens that end at each byte.  The last token is the one that may stand after the last
token of the prefix before it, which a test of that pair alone decides.  The ids of a word follow from its end, by
stepping back over the last tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

#: Pairs of tokens whose test results are kept.
KEPT_PAIRS = 2_000_000

NEVER = 1 << 62


class PrefixSolver:
    """Solves words for ``tokens`` (id: bytes) and ``merges`` (left id, right id, id of both together), best first."""

    def __init__(self, tokens: Mapping[int, bytes], merges: Iterable[tuple[int, int, int]]):
        import ahocorasick
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: its rank and the two that it was merged from
        for rank, (left, right, both) in enumerate(merges):
            self.rank[left, right] = rank
            self.parts.setdefault(both, (rank, left, right))
        self.automaton = ahocorasick.Automaton()
        for number, text in tokens.items():
            if number in self.parts or len(text) == 1:
                self.automaton.add_word(text.decode("latin-1"), (number, len(text)))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """(token, rank at which it is merged into the next) from the byte at one side of ``token`` up to itself."""
        if (token, side) not in self.edges:
            inner, edge, end = token, [], NEVER
            while inner in self.parts:
                edge.append((inner, end))
                end, inner = self.parts[inner][0], self.parts[inner][side]
            self.edges[token, side] = [(inner, end), *edge[::-1]]
        return self.edges[token, side]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two, so that nothing is merged over their seam."""
        before, after = self._edge(left, 2), self._edge(right, 1)
        i = j = 0
        while True:
            (a, a_end), (b, b_end) = before[i], after[j]
            seam = self.rank.get((a, b), NEVER)
            if seam < a_end and seam <= b_end and seam < NEVER:  # of equal pairs, the one further left is merged first
                return False
            if a_end == b_end == NEVER:
                return True
            if a_end <= b_end:
                i += 1
            else:
                j += 1

    def encode(self, word: bytes) -> list[int]:
        """The ids of one word, which no merge may leave."""
        data = word.decode("latin-1")
        last, sizes = [-1] * (len(data) + 1), [0] * (len(data) + 1)
        pairs, known = self.pairs, self.pairs.get
        for end, (token, size) in self.automaton.iter(data):
            end += 1
            if last[end] < 0:
                if size < end:
                    pair = last[end - size], token
                    fits = known(pair)
                    if fits is None:
                        fits = pairs[pair] = self._compatible(*pair)
                    if not fits:
                        continue
                last[end], sizes[end] = token, size
        if len(pairs) > KEPT_PAIRS:
            pairs.clear()
        ids, at = [], len(data)
        while at:
            ids.append(last[at])
            at -= sizes[at]
        return ids[::-1]
