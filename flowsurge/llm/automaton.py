"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts from one state that accepts every sequence of single bytes, and adds a gadget
for each merge of ``left`` and ``right``, in rank order:

1. For every path that reads ``left`` then ``right``, add an equivalent arc for the merged token.
2. Redirect ``left`` to a copy of its old target state that has no arc for ``right``.

All arcs with the same label share a target, so the transition table stores one target per token and
the missing arcs per state. A state with no arc for a token also has none for tokens later formed by
extending it to the right. Arcs are numbered so that these form a contiguous range, which keeps the
table to a few megabytes where a dense one would take gigabytes.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

from flowsurge.llm.pretokens import BYTE_LEVEL_ALPHABET

# A symbol is a byte value, plus this offset for a word's last byte if the vocabulary marks it.
WORD_END = 256
SYMBOLS = 2 * WORD_END
NO_TOKEN = -1

# Token ids of a merge rule: (left, right, merged).
Merge = tuple[int, int, int]


class TokenAutomaton:
    """A DFA compiled from byte-level BPE merges. Its size depends only on the vocabulary.

    Args:
        vocabulary: Mapping from token string to token id.
        merges: Pairs of token strings to merge, in rank order.
        end_of_word_suffix: Suffix that marks the last token of a word, if any.

    Raises:
        ValueError: If a merge uses a token that does not exist yet, or produces a duplicate token.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str = "",
    ) -> None:
        alphabet = [
            *BYTE_LEVEL_ALPHABET,
            *(
                char + end_of_word_suffix
                for char in BYTE_LEVEL_ALPHABET
                if end_of_word_suffix
            ),
        ]
        token_symbols = {
            vocabulary[char]: (symbol,) for symbol, char in enumerate(alphabet)
        }
        base_tokens = list(token_symbols)
        rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        for rank, (left, right, merged) in enumerate(rules):
            if (
                left not in token_symbols
                or right not in token_symbols
                or merged in token_symbols
            ):
                raise ValueError(f"Merge {rank} is out of order or repeats a token")
            token_symbols[merged] = token_symbols[left] + token_symbols[right]

        vocab_size = max(token_symbols) + 1
        self._word_end = WORD_END if end_of_word_suffix else 0
        self._length = [
            len(token_symbols.get(token, ())) for token in range(vocab_size)
        ]
        self._arc, widths = _assign_arc_numbers(vocab_size, base_tokens, rules)
        self._target, self._missing = _add_gadgets(
            base_tokens, rules, self._arc, widths
        )
        self._build_trie(
            vocab_size, {token: token_symbols[token] for token in self._target}
        )

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether the tokens are the canonical BPE encoding of the bytes they decode to."""
        all_known = all(token in self._target for token in tokens)
        return all_known and all(map(self._may_follow, tokens, tokens[1:]))

    def encode(self, word: bytes) -> list[int]:
        """Encode a non-empty word as the token ids along its unique path through the DFA.

        Uses longest-match-first search with backtracking. Each prefix has only one path, so no
        position is reached twice and the running time is linear in the word length.
        """
        symbols = list(word)
        symbols[-1] += self._word_end
        token_lengths = self._length
        prefix_tokens = self._shorter
        path, position = [], 0
        while position < len(symbols):
            token = self._longest_token(symbols, position)
            while path and not self._may_follow(path[-1], token):
                while (token := prefix_tokens[token]) == NO_TOKEN:
                    token = path.pop()
                    position -= token_lengths[token]
            path.append(token)
            position += token_lengths[token]
        return path

    def _may_follow(self, prev_token: int, token: int) -> bool:
        """Return whether the target state of ``prev_token`` has an arc for ``token``."""
        return (
            not bisect_right(self._missing[self._target[prev_token]], self._arc[token])
            & 1
        )

    def _longest_token(self, symbols: Sequence[int], start: int) -> int:
        branches, node = self._branches, 0
        for position in range(start, len(symbols)):
            child = branches.get(node * SYMBOLS + symbols[position])
            if child is None:
                break
            node = child
        return self._longest[node]

    def _build_trie(
        self, vocab_size: int, token_symbols: Mapping[int, Sequence[int]]
    ) -> None:
        """Build the trie used to look up the tokens that match at a position, longest first."""
        self._branches: dict[int, int] = {}
        self._longest, self._shorter = [NO_TOKEN], [NO_TOKEN] * vocab_size
        for token in sorted(token_symbols, key=self._length.__getitem__):
            node = 0
            for symbol in token_symbols[token]:
                child = self._branches.setdefault(
                    node * SYMBOLS + symbol, len(self._longest)
                )
                if child == len(self._longest):
                    self._longest.append(self._longest[node])
                node = child
            self._shorter[token], self._longest[node] = self._longest[node], token


def _assign_arc_numbers(
    vocab_size: int, base_tokens: Sequence[int], rules: Sequence[Merge]
) -> tuple[list[int], list[int]]:
    """Return each token's arc number and the width of the arc range each merge's gadget removes.

    Numbering is pre-order: each token is followed by its right extensions, latest merge first.
    """
    subtree_sizes = [1] * vocab_size
    arc_numbers = [0] * vocab_size
    widths = []
    for left, right, merged in reversed(rules):
        arc_numbers[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        widths.append(subtree_sizes[right])
    for prev_token, token in zip(base_tokens, base_tokens[1:]):
        arc_numbers[token] = arc_numbers[prev_token] + subtree_sizes[prev_token]
    for left, _, merged in rules:
        arc_numbers[merged] += arc_numbers[left]
    return arc_numbers, widths[::-1]


def _add_gadgets(
    base_tokens: Sequence[int],
    rules: Sequence[Merge],
    arc_numbers: Sequence[int],
    widths: Sequence[int],
) -> tuple[dict[int, int], dict[int, array]]:
    """Return each token's target state and the boundaries of each state's missing arc ranges."""
    target_states = dict.fromkeys(base_tokens, 0)
    missing_arcs = [array("H" if len(arc_numbers) < 1 << 16 else "I")]
    for (left, right, merged), width in zip(rules, widths):
        if left not in target_states or right not in target_states:
            continue
        ranges = missing_arcs[target_states[left]]
        if bisect_right(ranges, arc_numbers[right]) & 1:
            continue  # Earlier merges prevent these two tokens from ever being adjacent.
        target_states[merged] = target_states[right]
        target_states[left] = len(missing_arcs)
        missing_arcs.append(
            _merge_range(ranges, arc_numbers[right], arc_numbers[right] + width)
        )
    return target_states, {
        state: missing_arcs[state] for state in target_states.values()
    }


def _merge_range(ranges: array, start: int, end: int) -> array:
    """Return the sorted boundaries of the disjoint ranges after merging in ``[start, end)``."""
    lo = bisect_left(ranges, start)
    hi = bisect_right(ranges, end)
    new_bounds = [bound for bound, index in ((start, lo), (end, hi)) if index % 2 == 0]
    return ranges[:lo] + array(ranges.typecode, new_bounds) + ranges[hi:]
