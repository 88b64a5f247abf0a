"""Token ids of texts through a table of distinct words, so that the tokenizer sees each word once.

Both kinds of public tokenizer used here cut texts at white space before they
merge anything, so a text's ids are those of its words in a row.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import cache
from itertools import accumulate, chain, filterfalse, pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from churnlens.llm.words import utf8

#: Words a task remembers before it starts over; only speed depends on it.
MOST_WORDS = 250_000
#: Words of letters only that the tokenizer gets as one text.
JOINED_WORDS = 256
#: Punctuation that is encoded apart from the word it closes, unless a special token has it.
CLOSING = ".,;:!?*&%$#"
# Some letters end in a mark when lower-cased, and marks go with punctuation.
_LETTERS = frozenset(c for c in map(chr, range(0x250)) if c.lower().isalpha())

# White space beyond ASCII, as UTF-8: NEL, no-break space, Ogham space, U+2000 to U+206F (which also has dashes and quotes), ideographic space.
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2[\x80\x81]|\xe3\x80\x80")
_WORD_AND_SPACE = re.compile(rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_ANY_WORD_AND_SPACE = re.compile(f"[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+")


def words_with_space(text: bytes) -> list[bytes]:
    """Cut a text into words that keep the white space before them; joined they are the text again."""
    if _WIDE_SPACE.search(text):
        return [w.encode() for w in _ANY_WORD_AND_SPACE.findall(text.decode())]
    return _WORD_AND_SPACE.findall(text)


@cache
def load_tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task for each core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@cache
def _final_ids(path: str) -> np.ndarray | None:
    """Whether each id ends a word, for vocabularies that mark every such id; else None."""
    tokenizer = load_tokenizer(path)
    mark, vocabulary = getattr(tokenizer.model, "end_of_word_suffix", None), tokenizer.get_vocab()
    if not mark or not all(x + mark in vocabulary for x in vocabulary if len(x) == 1):
        return None
    final = np.zeros(max(vocabulary.values()) + 1, bool)
    final[[i for x, i in vocabulary.items() if x.endswith(mark)]] = True
    return final


class _Recent(dict):
    """A table of bounded size: once full, it forgets what was not asked for since it was last full."""

    older: dict = {}

    def __init__(self, most: int):
        self.most = most

    def look_up(self, keys: list, make: Callable[[list], Iterable[bytes]]) -> list[bytes]:
        """Values of all keys; `make` gives those of new ones."""
        values = list(map(self.get, keys))
        missing = [i for i, v in enumerate(values) if v is None]
        new = {keys[i] for i in missing}
        if len(self) + len(new) > self.most:
            self.older = dict(self)
            self.clear()
            self.update(zip(keys, values, strict=True))
        again = {k: self.older[k] for k in new if k in self.older}
        new = list(new - again.keys())
        self.update(again)
        self.update(zip(new, make(new), strict=True))
        for i in missing:
            values[i] = self[keys[i]]
        return values


class WordTable:
    """Ids of words as little-endian 32-bit integers; `known` holds parts of words that were encoded before.

    Many words differ only in closing punctuation or, where the tokenizer ignores
    it, in case.  What they share, their parts, is encoded once.
    """

    def __init__(self, path: str, known: dict[str, bytes] | None = None, most: int = MOST_WORDS):
        self.tokenizer, self.known, self.final = load_tokenizer(path), known or {}, _final_ids(path)
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("Aa") == "aa"
        special = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.closing = "".join(c for c in CLOSING if c not in special)
        self.ending = f"(?s)^(?P<body>.*[{''.join(sorted(_LETTERS))}])(?P<end>(?:{'|'.join(map(re.escape, self.closing))})*)$"
        self.words, self.parts = _Recent(most), _Recent(most)

    def look_up(self, words: list[bytes]) -> list[bytes]:
        return self.words.look_up(words, self._from_parts)

    def _from_parts(self, words: list[bytes]) -> Iterable[bytes]:
        bodies, ends = self.cut(words)
        return map(add, self.parts.look_up(bodies, self._encode), self.parts.look_up(ends, self._encode))

    def _encode(self, parts: list[str]) -> list[bytes]:
        new = list(filterfalse(self.known.__contains__, parts))
        made = self._encode_joined([x for x in new if x.isalpha()]) if self.final is not None else {}
        new = list(filterfalse(made.__contains__, new))
        codes = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        made.update(zip(new, (array("I", c.ids).tobytes() for c in codes), strict=True))
        return [made[x] if x in made else self.known[x] for x in parts]

    def _encode_joined(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words of letters, encoded many at a time and cut after each id that ends a word.

        A few letters become several words for the tokenizer; texts with such are left out.
        """
        groups = [words[i:i + JOINED_WORDS] for i in range(0, len(words), JOINED_WORDS)]
        made = {}
        for group, code in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(code.ids, np.uint32)
            ends = (np.flatnonzero(self.final[ids]) + 1) * 4
            if len(ends) == len(group):
                whole = ids.tobytes()
                made.update(zip(group, (whole[a:b] for a, b in pairwise([0, *ends.tolist()])), strict=True))
        return made

    def cut(self, words: list[bytes]) -> tuple[list[str], list[str]]:
        """Words without their closing punctuation, and that punctuation, which tokenizers never merge with a letter."""
        texts = [(w.lower() if self.lowers and w.isascii() else w).decode() for w in words]
        bodies = [b if (b := t.rstrip(self.closing))[-1:] in _LETTERS else t for t in texts]
        return bodies, [t[len(b):] for t, b in zip(texts, bodies, strict=True)]

    def encode(self, texts: list[list[bytes]]) -> list[bytes]:
        """Ids of each text, given as its words."""
        codes = self.look_up(list(chain.from_iterable(texts)))
        ends = list(accumulate(map(len, texts), initial=0))
        return [b"".join(codes[a:b]) for a, b in pairwise(ends)]

    def encode_texts(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text, cut at white space; null counts as empty."""
        texts = pc.ascii_split_whitespace(texts.fill_null(""))
        words = texts.flatten().dictionary_encode()
        whole = words.dictionary
        if self.lowers:
            whole = pc.if_else(pc.string_is_ascii(whole), pc.ascii_lower(whole), whole)
        cut = pc.extract_regex(whole, self.ending)  # null where no letter stands before the closing punctuation
        parts = [pc.coalesce(pc.if_else(cut.is_valid(), pc.struct_field(cut, x), None), y).dictionary_encode() for x, y in (("body", whole), ("end", ""))]
        codes = [pa.array(self.parts.look_up(p.dictionary.to_numpy(zero_copy_only=False).tolist(), self._encode), pa.large_binary()).take(p.indices) for p in parts]
        data, at = utf8(pc.binary_join_element_wise(*codes, pa.scalar(b"", pa.large_binary())).take(words.indices))
        data, ends = data.tobytes(), at[np.r_[0, np.cumsum(texts.value_lengths().to_numpy())]].tolist()
        return [data[a:b] for a, b in pairwise(ends)]
