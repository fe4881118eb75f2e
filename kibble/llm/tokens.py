"""Token ids of whole texts, by a tokenizer file of the tokenizers library.

The tokenizer must treat the words of a text, split at white space, one by
one, as BPE with word ends does.  A word's ids then never depend on its
neighbours, and each worker encodes every distinct word once instead of
every word of the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A worker forgets the ids of known words beyond this many.
CACHED_WORDS = 700_000
#: Bytes of texts that are split into words at once.
SLICE = 16 << 20
#: Words that are handed to the tokenizer as one text.
BATCH = 2000
#: A mark that ends a word of letters is a token of its own.
MARKS = (".", ",")


def slices[T: (str, bytes)](text: T, size: int = SLICE // 16) -> Iterator[T]:
    """``text`` in parts of about ``size`` characters, cut at spaces or line ends only."""
    space, line = (" ", "\n") if isinstance(text, str) else (b" ", b"\n")
    at = 0
    while len(text) - at > size:
        cut = max(text.rfind(space, at, at + size), text.rfind(line, at, at + size))
        if cut <= at:
            cut = min((x for x in (text.find(space, at + size), text.find(line, at + size)) if x > 0), default=len(text))
        yield text[at:cut]
        at = cut
    yield text[at:]


class WordEncoder:
    """Encodes arrays of texts; ids come as bytes, four for each id, lowest byte first."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        #: The same model for words that need no normalizing and no further splitting.
        self.bare = Tokenizer(self.tokenizer.model)
        self.bare.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Encode new ``words``; those of letters go through the tokenizer many at a time."""
        ascii, plain, other = [], [], [*MARKS]
        for word in words:
            (other if not word.isalpha() else ascii if word.isascii() else plain).append(word)
        for tokenizer, group in ((self.bare, ascii), (self.tokenizer, plain)):
            parts = [group[i : i + BATCH] for i in range(0, len(group), BATCH)]
            found = tokenizer.encode_batch_fast([" ".join(p) for p in parts], add_special_tokens=False)
            for part, encoded in zip(parts, found):
                ids = np.array(encoded.ids, "<u4")
                ends = np.flatnonzero(self.closes[ids]) + 1
                if len(ends) != len(part):  # some word has several parts
                    other += part
                    continue
                data, at = ids.tobytes(), 0
                for word, end in zip(part, (ends * 4).tolist()):
                    self.known[word], at = data[at:end], end
        found = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(other, found))

    def joined(self, texts: pa.Array) -> pa.Array:
        """The ids of each text of an array that is small enough to split at once."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        marked = [w[-1:] in MARKS and w[:-1].isalpha() for w in distinct]
        stems = [w[:-1] if m else w for w, m in zip(distinct, marked)]
        if new := set(stems).difference(self.known):
            self.learn(sorted(new))
        known = self.known
        ids = [known[s] + known[w[-1]] if m else known[s] for s, w, m in zip(stems, distinct, marked)]
        ids = pa.array(ids, pa.large_binary()).take(coded.indices)
        if not len(ids):
            return pa.array([b""] * len(texts), pa.large_binary())
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), data])

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; null counts as the empty text."""
        texts = texts.fill_null("")
        sizes = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))]
        at = 0
        while at < len(texts):
            to = int(np.searchsorted(sizes, sizes[at] + SLICE, "right")) - 1
            if to <= at:
                yield b"".join(self.joined(pa.array([part]))[0].as_py() for part in slices(texts[at].as_py()))
                to = at + 1
            else:
                yield from (x.as_py() for x in self.joined(texts[at:to]))
            at = to


@lru_cache(1)
def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file's content, kept from task to task."""
    return WordEncoder(definition)


def read_definition(path: str) -> str:
    """Content of a tokenizer file on the driver; tasks get it with their code."""
    with open(path, encoding="utf-8") as f:
        return f.read()
