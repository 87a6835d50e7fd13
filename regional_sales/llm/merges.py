"""Which tokens of a BPE vocabulary can stand side by side."""

MAX_KNOWN = 250_000       # pairs of tokens
NEVER = 1 << 30


class MergeRules:
    """Tells whether merging leaves two neighbouring tokens as they are.

    `ranks` maps a token's text (str or bytes) to its number. Merges go by
    the number of what they make, smallest first, and leftmost among equals.
    """

    def __init__(self, ranks: dict):
        self.ranks = ranks
        self.tokens = {number: token for token, number in ranks.items()}
        self.parts: dict[int, tuple[list, list] | None] = {}
        self.fits: dict[tuple[int, int], bool] = {}

    def edges(self, token: int) -> tuple[list, list] | None:
        """The parts that a token consists of while it is merged, down its left and its right edge.

        Each part comes with the rank of the merge that ends it. None for a
        token that merging never makes.
        """
        if token in self.parts:
            return self.parts[token]
        text = self.tokens[token]
        parts, last = [text[i:i + 1] for i in range(len(text))], None
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            if rank == NEVER:
                break
            last = parts[at:at + 2]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) > 1:
            found = None
        elif last is None:
            found = [(text, NEVER)], [(text, NEVER)]
        else:
            found = tuple([(text, NEVER), (side[0][0], token), *side[1:]] for side in (
                self.edges(self.ranks[last[0]])[0], self.edges(self.ranks[last[1]])[1]))
        self.parts[token] = found
        return found

    def follows(self, last: int, token: int) -> bool:
        """Whether `token` can come after `last` (-1: first in the word): no merge joins parts of both."""
        if (found := self.fits.get((last, token))) is None:
            if len(self.fits) > MAX_KNOWN:
                self.fits.clear()
            own = self.edges(token)
            found = own is not None
            if found and last >= 0:
                found = not any((rank := self.ranks.get(left + right, NEVER)) < ends and rank <= own_ends and rank < NEVER
                                for left, ends in self.edges(last)[1] for right, own_ends in own[0])
            self.fits[last, token] = found
        return found
