"""Token ids of whole texts from a vocabulary file of the ``tokenizers`` library.

Byte-level BPE splits a text into pieces by a left-to-right pattern and merges
bytes only inside a piece, always the pair with the earliest merge. Where ids
number the merges in their order, the vocabulary alone says which pair that is.
``tiktoken`` works from such a vocabulary several times faster than
``tokenizers`` and gives the same ids, so it encodes the texts of these files.

The pattern keeps no memory from one piece to the next. If two encodings of
overlapping chunks both start a piece at the same character, they agree from
there on, up to the few characters before a chunk's end that the pattern would
have looked beyond.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import tiktoken

#: Characters that the piece pattern looks ahead at most ("'re").
LOOKAHEAD = 4
#: How byte-level vocabularies split a text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranked(spec: dict) -> tiktoken.Encoding | None:
    """An encoding by ranks that equals ``spec``, or None if it is no plain byte-level BPE in merge order."""
    model, split, added = spec["model"], spec.get("pre_tokenizer") or {}, spec.get("added_tokens") or []
    plain = (model.get("type") == "BPE" and spec.get("normalizer") is None and split.get("type") == "ByteLevel"
             and split.get("use_regex", True) and not split.get("add_prefix_space")
             and not any(model.get(x) for x in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
             and not any(x["lstrip"] or x["rstrip"] or x["single_word"] for x in added))
    if not plain:
        return None
    vocabulary, letters = model["vocab"], _byte_letters()
    special = {x["content"]: x["id"] for x in added}
    pairs = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    if not letters.keys() <= vocabulary.keys() or [vocabulary.get(p) for p in pairs] != list(range(256, 256 + len(pairs))):
        return None
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


class TextEncoder:
    """Encodes texts exactly as the library does, without added special tokens.

    Special strings that a text holds become their tokens, as is the library's default.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self._tokenizer.to_str())
        self.longest_added = max((len(x["content"]) for x in spec.get("added_tokens") or []), default=0)
        self._ranked = _ranked(spec)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self._ranked:
            ids = self._ranked.encode_to_numpy(text, allowed_special="all")
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, "<u4").tobytes()

    def pieces(self, text: str) -> tuple[int, np.ndarray, np.ndarray]:
        """Number of tokens, and of each piece the first token and the first character."""
        found = self._tokenizer.encode(text, add_special_tokens=False)
        words = np.array([-1 if w is None else w for w in found.word_ids], np.int64)
        first = np.flatnonzero(np.diff(words, prepend=-2))
        offsets = found.offsets
        starts = np.array([offsets[i][0] for i in first], np.int64)
        return len(found.ids), first, starts


@functools.lru_cache(maxsize=2)
def encoder_for(path: str) -> TextEncoder:
    """The encoder of a vocabulary file; a Python worker keeps it from task to task."""
    return TextEncoder(path)


def count_in_chunks(encoder: TextEncoder, text: str, chunk: int, overlap: int) -> int:
    """Tokens of a long text, encoded in overlapping chunks of ``chunk`` characters.

    Neighbouring chunks are spliced at the last character where both start a
    piece. If there is none, because one piece fills the overlap, the overlap
    is doubled, and when it reaches back to the previous splice, the chunk is.
    """
    unsure = encoder.longest_added + LOOKAHEAD
    begin, size = 0, chunk
    tokens, first, starts = encoder.pieces(text[:size])
    done, sure = 0, 0  # tokens counted; the token of this chunk from which counting goes on
    while begin + size < len(text):
        end, back, splice = begin + size, overlap, None
        floor = begin + int(starts[np.searchsorted(first, sure)])  # the previous splice
        while splice is None and end - back > floor:
            right_tokens, right_first, right_starts = encoder.pieces(text[end - back:end - back + chunk])
            common, here, there = np.intersect1d(starts + begin, right_starts + end - back, return_indices=True)
            fit = np.flatnonzero((common <= end - unsure) & (common > floor))
            if len(fit):
                splice = int(first[here[fit[-1]]]), int(right_first[there[fit[-1]]])
            elif back >= chunk - 1:
                break
            back = min(2 * back, chunk - 1) if splice is None else back
        if splice is None:
            size *= 2
            tokens, first, starts = encoder.pieces(text[begin:begin + size])
            continue
        done += splice[0] - sure
        begin, size, sure = end - back, chunk, splice[1]
        tokens, first, starts = right_tokens, right_first, right_starts
    return done + tokens - sure
