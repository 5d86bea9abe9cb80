"""Pre-tokenise texts with a tokenizer's split pattern, matching tiktoken's boundaries.

The ``regex`` package may support a newer Unicode version than tiktoken, and so classify characters
as letters or digits that tiktoken treats as unassigned. These are masked during pattern matching.
"""

import sys
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

# A noncharacter, which no version of Unicode will assign.
_UNASSIGNED_CODE_POINT = 0xFFFF


class PreTokenizer:
    """Splits texts into pre-tokens using a regex pattern, which must have no capturing groups."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must have no capturing groups")
        self._mask = dict.fromkeys(
            [*map(ord, _find_unsupported_characters()), _UNASSIGNED_CODE_POINT],
            _UNASSIGNED_CODE_POINT,
        )
        range_starts = sorted(
            code_point for code_point in self._mask if code_point - 1 not in self._mask
        )
        range_ends = sorted(
            code_point for code_point in self._mask if code_point + 1 not in self._mask
        )
        ranges = (
            rf"\x{{{start:X}}}-\x{{{end:X}}}"
            for start, end in zip(range_starts, range_ends)
        )
        self._any_masked = f"[{''.join(ranges)}]"

    def split(self, texts: pa.Array) -> pa.Array:
        """Return a list of pre-tokens for each text."""
        needs_mask = pc.match_substring_regex(texts, self._any_masked).to_pylist()
        pre_tokens = (
            (self._split_masked if use_mask else self._pattern.findall)(text.as_py())
            for text, use_mask in zip(texts, needs_mask)
        )
        return pa.array(pre_tokens, pa.list_(pa.string()), size=len(texts))

    def _split_masked(self, text: str) -> list[str]:
        matches = self._pattern.finditer(text.translate(self._mask))
        return [text[match.start() : match.end()] for match in matches]


@cache
def _find_unsupported_characters() -> str:
    """Return the characters that are assigned in ``regex`` but unassigned in tiktoken.

    tiktoken does not expose its Unicode tables, so they are inferred with a byte-level encoding,
    which keeps exactly the characters that its pattern matches.
    """
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assigned_chars = regex.sub(r"[\p{Cn}\p{Co}\p{Cs}]+", "", all_chars)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    unassigned_encoding = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return bytes(unassigned_encoding.encode_ordinary(assigned_chars)).decode()
