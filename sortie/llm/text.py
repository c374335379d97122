"""Small text helpers shared by the operators: batches of rows, words and token ids."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space as a character class body: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"

# Texts that can't be cut at single blanks: odd white space (or the mark of a text's first piece), and blanks or line feeds beside others or at an end.
UNEVEN = r"[\x00\t\r\x0b\x0c\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|  | \n|\n |\A[ \n]|[ \n]\z"

# Further places where a token always ends: before a word's closing punctuation, and around one or two line feeds.
# A zero character begins a piece that does not follow a blank.
CUTS = ((r"(\pL)([.,;:!?]+)([ \n]|\z)", "\\1 \0\\2\\3"), (r"([^\n])\n([^\n])", "\\1 \0\n \0\\2"), (r"([^\n])\n\n([^\n])", "\\1 \0\n \0\n \0\\2"))


def words(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space, with A-Z in lower case; none for a null text."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def batches(parts: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for part in parts:
        for at in range(0, part.num_rows, rows):
            yield part.slice(at, rows)


class WordEncoder:
    """Token ids of whole texts, with every distinct piece, mostly a word, encoded once.

    Both tokenizers end a token at a blank between two other characters, so the ids of the
    pieces, each with its leading blank, are the ids of the text. A text with white space next
    to a blank, or with a special token in it, goes through the tokenizer whole. Ids come as little-endian 32-bit bytes.
    Arrow cuts the texts, finds their distinct pieces and puts the ids together.
    """

    #: Pieces kept per worker, about. Those not met lately are forgotten, which costs time only.
    KEPT = 1_000_000
    JOINED = 32  # new pieces encoded as one text
    AT_ONCE = 1 << 23  # bytes of text whose distinct pieces are found together, about

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([UNEVEN, *(f"(?i:{x})" for x in special)])
        self.opens = np.zeros(self.tokenizer.get_vocab_size(), bool)  # ids that begin with a blank
        self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token[0] == "\u0120"]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _joined_ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that follow a blank, several at a time if the tokenizer marks where each begins."""
        texts = [" " + " ".join(pieces[at:at + self.JOINED]) for at in range(0, len(pieces), self.JOINED)]
        if not texts or not self.opens[np.frombuffer(self._ids(texts[:1])[0], "<u4")].any():
            return self._ids([" " + x for x in pieces])
        coded = b"".join(self._ids(texts))
        at = [*(4 * np.flatnonzero(self.opens[np.frombuffer(coded, "<u4")])).tolist(), len(coded)]
        return [coded[a:b] for a, b in zip(at, at[1:])]

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        """Ids of distinct pieces; those with a zero character in front stand as they are, others follow a blank."""
        missing = [x for x in pieces if x not in self.known]
        self.known.update((x, self.older[x]) for x in missing if x in self.older)
        new = [x for x in missing if x not in self.older]
        after, other = [x for x in new if x[:1] != "\0"], [x for x in new if x[:1] == "\0"]
        self.known.update(zip(after, self._joined_ids(after)))
        self.known.update(zip(other, self._ids([x[1:] for x in other])))
        found = [self.known[x] for x in pieces]
        if len(self.known) > self.KEPT // 2:
            self.known, self.older = {}, self.known
        return found

    def encode(self, texts: list[str | None] | pa.Array) -> list[bytes]:
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        groups = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // self.AT_ONCE
        starts = [*np.unique(groups, return_index=True)[1].tolist(), len(texts)]
        return [ids for a, b in zip(starts, starts[1:]) for ids in self._encode(texts.slice(a, b - a))]

    def _encode(self, texts: pa.Array) -> list[bytes]:
        whole = pc.match_substring_regex(texts, self.whole)
        marked = pc.binary_join_element_wise("\0", texts.filter(pc.invert(whole)), "")
        for place, pieces in CUTS:
            marked = pc.replace_substring_regex(marked, place, pieces)
        cut = pc.split_pattern(marked, " ")
        pieces = cut.values.dictionary_encode()
        ids = pa.array(self._look_up(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(pieces.indices)
        ends = np.append(0, np.cumsum(pc.binary_length(ids).to_numpy()))[cut.offsets.to_numpy()].tolist()
        joined = memoryview(ids.buffers()[2] or b"")
        plain = (joined[a:b].tobytes() for a, b in zip(ends, ends[1:]))
        others = iter(self._ids(texts.filter(whole).to_pylist()))
        return [next(others if x else plain) for x in whole.to_pylist()]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process. Tasks that follow each other in one worker share what it has learned."""
    return WordEncoder(path)
