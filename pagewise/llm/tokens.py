"""Token ids of many texts at once with a tokenizer file of the ``tokenizers`` library.

Byte-level BPE never joins a word with the white space that follows it, so a text's
ids are those of its words, each taken with the white space before it, one after
another. Most words of a corpus repeat; each worker therefore encodes a word once
and copies its ids from then on.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagewise.llm.memory import keep, trim
from pagewise.llm.text import Spans, blocks, words

#: Words whose ids a worker keeps before it starts afresh; bounds its memory.
KEPT_WORDS = 1_200_000
#: Words among them that are not sorted in yet.
LATEST_WORDS = 50_000
#: White space that the tokenizer knows besides the ASCII kinds that separate words here.
OTHER_SPACE = r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

#: Byte-level vocabularies write each byte as a letter: visible ones as themselves, the others as those from code point 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


def tokenizer_file(path: str | None = None) -> str:
    """The text of a tokenizer file: ``path``, or the byte-level one in the folder ``TOKENIZER_DIR`` names.

    The driver reads the file and sends it along with the job, so executors need no copy.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _doubled(values: np.ndarray) -> np.ndarray:
    """``values`` with as much room again, which takes no memory before it is used."""
    out = np.zeros(2 * len(values), values.dtype)
    out[: len(values)] = values
    return out


class Encoder:
    """Encodes texts; strings of special tokens in a text are ordinary text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        # kept ids take half the memory where the vocabulary is small enough
        self.kind = np.uint16 if max(self.tokenizer.get_vocab().values(), default=0) < 1 << 16 else np.uint32
        self._forget()
        trim()

    def _forget(self) -> None:
        self.ids = np.zeros(1 << 16, self.kind)
        self.places = np.zeros(1 << 16, np.int64)
        # known words by hash with their numbers: many in sorted order, and the latest ones, which are sorted in now and then
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.latest: dict[int, int] = {}

    def _known(self) -> int:
        return len(self.hashes) + len(self.latest)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of words given by their sorted hashes, -1 where unknown."""
        if len(self.latest) > LATEST_WORDS:
            new = np.fromiter(self.latest.keys(), np.uint64, len(self.latest))
            order = np.argsort(new)
            at = np.searchsorted(self.hashes, new[order])
            self.numbers = np.insert(self.numbers, at, np.fromiter(self.latest.values(), np.uint32, len(new))[order])
            self.hashes = np.insert(self.hashes, at, new[order])
            self.latest = {}
        found = np.full(len(hashes), -1, np.int64)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            found = np.where(self.hashes[at] == hashes, self.numbers[at].astype(np.int64), -1)
        rest = np.flatnonzero(found < 0)
        found[rest] = [self.latest.get(h, -1) for h in hashes[rest].tolist()]
        return found

    def _learn(self, hashes: list[int], pieces: list[str]) -> None:
        # a space and letters are one unit to the model; other pieces may have to be split first
        plain = [p[0] == " " and p[1:].isalpha() for p in pieces]
        known = self._known()
        odd = [p for p, simple in zip(pieces, plain, strict=True) if not simple]
        split = self.tokenizer.encode(odd, is_pretokenized=True, add_special_tokens=False) if odd else None
        ends = np.cumsum(np.bincount(np.array(split.word_ids, np.int64), minlength=len(odd))).tolist() if odd else []
        rest, ids, sizes, at, taken = split.ids if odd else [], [], [], 0, 0
        for piece, simple in zip(pieces, plain, strict=True):
            if simple:
                new = [t.id for t in self.model.tokenize(piece.encode().decode("latin-1").translate(BYTE_LETTERS))]
            else:
                new = rest[at : ends[taken]]
                at, taken = ends[taken], taken + 1
            ids += new
            sizes.append(len(new))
        start = int(self.places[known])
        while start + len(ids) > len(self.ids):
            self.ids = _doubled(self.ids)
        while known + len(pieces) >= len(self.places):
            self.places = _doubled(self.places)
        self.ids[start : start + len(ids)] = ids
        self.places[known + 1 : known + len(pieces) + 1] = start + np.cumsum(sizes)
        self.latest.update(zip(hashes, range(known, known + len(pieces)), strict=True))

    def encode(self, texts: pa.Array):
        """Yield the ids of each text (null: none) as a uint32 array, in order."""
        odd = pc.fill_null(pc.match_substring_regex(texts, OTHER_SPACE), False).to_numpy(zero_copy_only=False)
        for row, data, offsets in blocks(texts):
            _, ends, first = words(data, offsets)
            # a piece is a word with the white space before it; white space that ends a text is a piece too
            inner = np.unique(np.concatenate((offsets, ends)))
            starts, ends = inner[:-1], inner[1:]
            hashes = Spans(data).hashes(starts, ends)
            distinct, sample, inverse = np.unique(hashes, return_index=True, return_inverse=True)
            if self._known() > KEPT_WORDS:
                self._forget()
            slots = self._find(distinct)
            new = np.flatnonzero(slots < 0)
            if len(new):
                raw, known = data.tobytes(), self._known()
                self._learn(distinct[new].tolist(), [raw[starts[i] : ends[i]].decode() for i in sample[new].tolist()])
                slots[new] = np.arange(known, known + len(new))
            places, slots = self.places, slots[inverse]
            sizes = places[slots + 1] - places[slots]
            until = np.concatenate((np.zeros(1, np.int64), np.cumsum(sizes)))
            ids = self.ids[np.repeat(places[slots] - until[:-1], sizes) + np.arange(until[-1])].astype(np.uint32)
            edges = until[np.searchsorted(starts, offsets)]
            for i in range(len(offsets) - 1):
                if odd[row + i]:
                    yield np.array(self.tokenizer.encode(texts[row + i].as_py(), add_special_tokens=False).ids, np.uint32)
                else:
                    yield ids[edges[i] : edges[i + 1]]


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """One encoder for each worker process, kept between tasks until one of another kind needs the memory."""
    keep(encoder.cache_clear)
    return Encoder(definition)
