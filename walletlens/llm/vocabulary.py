"""A byte-level BPE vocabulary and lookup tables for checking which token sequences are valid encodings."""

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from pathlib import Path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The pair-compatibility cache is populated lazily and cleared when it reaches this size.
REMEMBERED_PAIRS = 300_000

# Byte-level vocabularies map these bytes to themselves, and all others, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, merges as (left, right, merged) ids in rank order, and special token ids."""

    tokens: tuple[bytes, ...]
    merges: tuple[tuple[int, int, int], ...]
    specials: Mapping[bytes, int] = field(hash=False)


class PairTable(dict[tuple[int, int], bool]):
    """Pair-compatibility cache: ``table[left, right]`` is true if the pair's bytes encode to exactly these two tokens.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible in this
    sense (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._never = len(vocabulary.merges)
        self._ranks = {
            (left, right): rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }
        self._made_at = {
            token_id: -1
            for token_id, token_bytes in enumerate(vocabulary.tokens)
            if len(token_bytes) == 1
        }
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            if (
                left in self._made_at
                and right in self._made_at
                and self._stay_apart(left, right, rank)
            ):
                self._made_at.setdefault(merged, rank)

    @cached_property
    def reachable(self) -> dict[bytes, int]:
        """Mapping from bytes to id for every token that BPE can produce, in merge order."""
        return {
            self._vocabulary.tokens[token_id]: token_id for token_id in self._made_at
        }

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        compatible = self[pair] = self._stay_apart(*pair, self._never)
        return compatible

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Undo boundary merges, latest first, checking that no cross-boundary merge ranks before the one just undone."""
        token_ranks = self._made_at
        merges = self._vocabulary.merges
        while self._ranks.get((left, right), self._never) >= rank_limit:
            if token_ranks[left] > token_ranks[right]:
                rank_limit = token_ranks[left]
                left = merges[rank_limit][1]
            elif token_ranks[right] >= 0:
                # Equal-rank merges apply left to right, so here a cross-boundary merge also wins a tie.
                rank_limit = token_ranks[right] + 1
                right = merges[rank_limit - 1][0]
            else:
                return True
        return False


@lru_cache(maxsize=4)
def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a byte-level BPE file in ``tokenizers`` format, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    Only the machine that submits the job needs the file. Raises ``ValueError`` for options that would change token ids.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if unsupported := _find_unsupported_options(config):
        raise ValueError(
            f"{path} is not a plain byte-level BPE tokenizer; it has {', '.join(unsupported)}"
        )

    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = {0x100 + index: byte for index, byte in enumerate(non_printable)}
    token_ids = config["model"]["vocab"]
    specials = {token["content"]: token["id"] for token in config["added_tokens"]}
    bytes_by_id = {
        token_ids[token]: token.translate(byte_decoder).encode("latin-1")
        for token in token_ids
        if token not in specials
    }
    bytes_by_id |= {token_id: token.encode() for token, token_id in specials.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    return Vocabulary(
        tokens=tuple(
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ),
        merges=tuple(
            (token_ids[left], token_ids[right], token_ids[left + right])
            for left, right in pairs
        ),
        specials={token.encode(): token_id for token, token_id in specials.items()},
    )


def _find_unsupported_options(config: dict) -> list[str]:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = {
        "another model": model["type"] != "BPE",
        "a normalizer": config["normalizer"],
        "another pre-tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
    }
    for name in (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ):
        options[name] = model.get(name)
    for name in ("single_word", "lstrip", "rstrip"):
        options[name] = any(token[name] for token in config["added_tokens"])
    return [name for name, is_set in options.items() if is_set]
