"""Encode texts word by word, with the ids of words seen before taken from a table.

Byte-level BPE vocabularies split a text with a pattern before any merge, and
that split always starts a new piece at a space that a visible character
follows, and at a line feed between two visible characters. Texts can thus be
cut at those places and encoded part by part with the same ids. Most parts of a
corpus repeat, so each worker keeps the packed ids of those it has met.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

# White space as Unicode defines it; Python's own \s also takes the separators U+001C to U+001F.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_UNEVEN = re.compile(f"[{WHITE}](?:[{WHITE}]|$)")
_CUT = re.compile(f" (?=[^{WHITE}])")


class PackedWords(dict):
    """Packed ids by part of a text; a part without entry is encoded when it is first asked for.

    A key that starts with a line feed stands for itself, any other one for a
    space and the key. The table is emptied at ``limit`` entries, which bounds
    its memory and never changes a result.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int = 100_000):
        super().__init__()
        self.encode = encode
        self.limit = limit

    def __missing__(self, part: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        packed = self.encode(part if part[:1] == "\n" else " " + part)
        if len(part) <= 64:
            self[part] = packed
        return packed

    def encode_text(self, text: str) -> bytes:
        """The packed ids of a whole text."""
        if not text:
            return b""
        if _UNEVEN.search(text):  # runs of white space: cut only where the split surely starts anew
            first, *rest = _CUT.split(text)
        else:
            first, *rest = text.replace("\n", " \n").split(" ")
        return (self.encode(first) if first else b"") + b"".join(map(self.__getitem__, rest))


_SINGLE = re.compile(f"(?<=[^{WHITE}]) (?=[^{WHITE}])")
# Parts that hold white space after their separator, or U+2581, which stands for a space in some vocabularies.
_ROUGH = re.compile(f"\u2581|.[{WHITE}]", re.DOTALL)
_RARE = re.compile("[\u2581{}]".format(WHITE.replace(" ", "").replace("\t-\r", "\t\v-\r")))


class WordTable(dict):
    """Packed ids by part of a text, where all parts that a batch of texts brings anew are encoded in one call.

    ``encode`` gives the ids of a text as unsigned 32-bit integers. ``opens``
    tells for each id whether its token begins with a space or a line feed.
    Parts begin with one of the two and, but for rough ones, hold no white space
    after it, so the ids of many joined parts fall apart at these tokens. Texts
    are cut only at a single separator between visible characters: there both
    byte-level vocabularies and those that mark a word's first piece start anew.
    Before a batch, a table of more than ``limit`` parts is emptied, which bounds
    its memory and never changes a result.
    """

    def __init__(self, encode: Callable[[str], np.ndarray], opens: np.ndarray, limit: int = 1_000_000):
        super().__init__()
        self.encode, self.opens, self.limit = encode, opens, limit
        self.new: dict[str, None] = {}  # parts of this batch without entry

    def __missing__(self, part: str) -> None:
        self.new[part] = None

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """The packed ids of whole texts."""
        if len(self) > self.limit:
            self.clear()
        looked_up, rough = [], False
        for text in texts:
            if _UNEVEN.search(text):
                (first, *parts), rough = _SINGLE.split(text), True
            else:
                first, *parts = text.replace("\n", " \n").split(" ")
            ids = list(map(self.__getitem__, parts))
            looked_up.append((self.encode(first).tobytes() if first else b"", ids, parts if None in ids else ()))
        new, self.new = list(self.new), {}
        long = self._learn(new, rough)
        packed = [first + b"".join([own or self[part] for own, part in zip(ids, parts)] if parts else ids)
                  for first, ids, parts in looked_up]
        for part in long:
            del self[part]
        return packed

    def _learn(self, new: list[str], rough: bool) -> list[str]:
        """Enter new parts; those too long to keep for later batches are returned."""
        plain, alone = new, []
        if rough or _RARE.search("".join(new)):
            plain, alone = ([part for part in new if bool(_ROUGH.search(part)) == kind] for kind in (False, True))
        for first in range(0, len(plain), 1024):  # long texts cost some encoders more than their share
            some = plain[first:first + 1024]
            ids = self.encode("".join([part if part[:1] == "\n" else " " + part for part in some]))
            starts = np.flatnonzero(self.opens[ids])
            if len(starts) == len(some) and starts[0] == 0:
                packed, at = ids.tobytes(), [*(starts * 4).tolist(), len(ids) * 4]
                self.update(zip(some, [packed[a:b] for a, b in zip(at, at[1:])]))
            else:
                alone += some
        for part in alone:
            self[part] = self.encode(part if part[:1] == "\n" else " " + part).tobytes()
        return [part for part in new if len(part) > 64]


def byte_bpe_table(tokenizer_json: str, limit: int = 1_000_000) -> WordTable:
    """A table over a byte-level BPE given as the text of a tokenizers file; special tokens count as plain text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    entries = tokenizer.get_vocab(with_added_tokens=True)
    opens = np.zeros(max(entries.values()) + 1, bool)
    opens[[i for entry, i in entries.items() if entry[:1] in ("\u0120", "\u010a")]] = True  # a space, a line feed
    return WordTable(lambda text: np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
                                           np.uint32), opens, limit)
