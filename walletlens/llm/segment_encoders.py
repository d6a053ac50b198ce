"""Two equivalent BPE encoders that map a single segment to its token ids."""

import struct

import ahocorasick
import tiktoken

from walletlens.llm.vocabulary import PairTable, Vocabulary

# Each encoder caches token ids by segment and clears its cache once it exceeds this size.
REMEMBERED_BYTES = 64 << 20
_ENTRY_BYTES = 120


class SegmentEncoder(dict[bytes, bytes]):
    """Caching encoder: ``encoder[segment]`` returns the token ids packed as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._specials = vocabulary.specials
        self._held_bytes = 0

    def __missing__(self, text: bytes) -> bytes:
        if self._held_bytes > REMEMBERED_BYTES:
            self.clear()
            self._held_bytes = 0
        tokens = (
            [self._specials[text]] if text in self._specials else self._search(text)
        )
        packed = self[text] = struct.pack(f"<{len(tokens)}I", *tokens)
        self._held_bytes += _ENTRY_BYTES + len(text) + len(packed)
        return packed

    def _search(self, text: bytes) -> list[int]:
        raise NotImplementedError


class BacktrackingEncoder(SegmentEncoder):
    """Encodes a segment by backtracking search, without applying any merges.

    The BPE encoding of a text is the only tokenization in which all adjacent tokens are compatible. The search tries
    the longest token at each position first, then its prefixes, and backtracks at a dead end. Dead ends are never
    revisited, so the running time is linear in the segment length.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__(vocabulary)
        self._compatible = PairTable(vocabulary)
        self._sizes = [len(token) for token in vocabulary.tokens]

        tokens = self._compatible.reachable
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._longest_prefix: list[int | None] = [None] * len(vocabulary.tokens)
        for text, token in tokens.items():
            self._matcher.add_word(text.decode("latin-1"), token)
            prefixes = (text[:size] for size in range(len(text) - 1, 0, -1))
            self._longest_prefix[token] = next(
                (tokens[prefix] for prefix in prefixes if prefix in tokens), None
            )
        self._matcher.make_automaton()

    def _search(self, text: bytes) -> list[int]:
        sizes = self._sizes
        compatible = self._compatible
        longest_prefix = self._longest_prefix
        longest_match_at = {
            end - sizes[token] + 1: token
            for end, token in self._matcher.iter(text.decode("latin-1"))
        }

        tokens, dead_ends = [], set()
        position, token = 0, longest_match_at.get(0)
        while position < len(text):
            if token is None:
                dead_ends.add(position)
                position -= sizes[tokens[-1]]
                token = longest_prefix[tokens.pop()]
            elif position + sizes[token] in dead_ends or (
                tokens and not compatible[tokens[-1], token]
            ):
                token = longest_prefix[token]
            else:
                tokens.append(token)
                position += sizes[token]
                token = longest_match_at.get(position)
        return tokens


class MergingEncoder(SegmentEncoder):
    """Delegates BPE merges to the native ``tiktoken`` implementation, which is faster for typical words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__(vocabulary)
        tokens_in_merge_order = PairTable(vocabulary).reachable
        ranks = {text: rank for rank, text in enumerate(tokens_in_merge_order)}
        self._merger = tiktoken.Encoding(
            "segments", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._id_of_rank = list(tokens_in_merge_order.values())

    def _search(self, text: bytes) -> list[int]:
        return [
            self._id_of_rank[rank]
            for rank in self._merger.encode_ordinary(text.decode())
        ]
