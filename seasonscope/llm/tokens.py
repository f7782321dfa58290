"""Token ids of whole texts, with the encodings of words kept between texts."""

from __future__ import annotations

import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, normalizers, pre_tokenizers

#: Vocabulary file in the folder that TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"
#: The vocabulary's split pattern: contractions, letters, single digits, other signs.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Signs that stand together in one piece.  An apostrophe can begin a contraction.
SIGNS = string.punctuation.replace("'", "")
#: Latin text, whose normal form is its lower case.
PLAIN = regex.compile(r"[\x21-\x7E¡-ɏ]+")


def read_vocabulary(path: str | None = None) -> str:
    """Contents of the vocabulary file, which tasks get with their code."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def _for_pieces(vocabulary: str, steps: list) -> Tokenizer:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.normalizer = normalizers.Sequence([])
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), *steps])
    return tokenizer


def _pieces(word: str) -> tuple[str, ...] | list[str]:
    """The pieces of a lower-case word; most often letters and the signs behind them."""
    letters = word.rstrip(SIGNS)
    return (letters, word[len(letters) :]) if letters.isalpha() and letters != word else PIECES.findall(word)


class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space and
    marks the ends of words in its vocabulary.

    Such a tokenizer gives a text the ids of its words, one after another, and
    a word those of its pieces, so each distinct word is looked up once per
    call and each distinct piece is encoded once.  ``capacity`` bounds the
    words and the pieces kept; when it is reached, they are forgotten and
    collected anew.
    """

    def __init__(self, vocabulary: str, capacity: int = 1_000_000):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        # For pieces in normal form, joined by spaces.  The vocabulary writes
        # bytes as letters; for ASCII those are the bytes themselves.
        to_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.ascii_pieces = _for_pieces(vocabulary, [])
        self.other_pieces = _for_pieces(vocabulary, [to_letters])
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2") if self.tokenizer.get_vocab_size() <= 1 << 16 else np.dtype("<u4")
        vocab = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocab.values()) + 1, dtype=bool)  # tokens that end a piece
        self.closes[[i for token, i in vocab.items() if token.endswith("</w>")]] = True
        self.capacity = capacity
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """The ids of each text and ``end_id``, as bytes of ``dtype``."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        words = split.flatten().dictionary_encode()
        ids = self._ids(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids.append(np.array([end_id], self.dtype).tobytes())
        # The closing id stands behind the words of each text like one more word.
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        order = np.insert(words.indices.to_numpy(), ends, len(ids) - 1)
        joined = pa.array(ids, pa.large_binary()).take(pa.array(order))
        _, offsets, data = joined.buffers()
        bounds = np.append(0, ends + np.arange(1, len(ends) + 1))
        offsets = np.frombuffer(offsets, np.int64)[bounds]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), data])

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words."""
        new = [w for w in words if w not in self.words]
        if len(self.words) + len(new) > self.capacity:
            self.words.clear()
            new = words
        if new:
            self._learn(new)
        return [self.words[w] for w in words]

    def _learn(self, words: list[str]) -> None:
        text = "\n".join(words)
        special = [s for s in self.special if s in text]
        plain = [w for w in words if (w.isascii() and w.isprintable()) or PLAIN.fullmatch(w)]
        if special:
            plain = [w for w in plain if not any(s in w for s in special)]
        lower = "\n".join(plain).lower().split("\n")
        cut = [(t,) if t.isalpha() else _pieces(t) for t in lower]
        self._learn_pieces(set(chain.from_iterable(cut)))
        ids = self.pieces
        self.words.update(
            (word, ids[own[0]] if len(own) == 1 else b"".join([ids[p] for p in own]))
            for word, own in zip(plain, cut)
        )
        if len(plain) < len(words):
            for word in set(words).difference(plain):
                own = self.tokenizer.encode(word, add_special_tokens=False).ids
                self.words[word] = np.array(own, self.dtype).tobytes()

    def _learn_pieces(self, pieces: set[str]) -> None:
        new = pieces.difference(self.pieces)
        if len(self.pieces) + len(new) > self.capacity:
            self.pieces.clear()
            new = pieces
        for tokenizer, own in (
            (self.ascii_pieces, [p for p in new if p.isascii()]),
            (self.other_pieces, [p for p in new if not p.isascii()]),
        ):
            for k in range(0, len(own), 5000):
                self._encode_pieces(tokenizer, own[k : k + 5000])

    def _encode_pieces(self, tokenizer: Tokenizer, pieces: list[str]) -> None:
        """Encode many pieces in one call, joined by spaces."""
        encoded = tokenizer.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)[0]
        ids = np.array(encoded.ids, self.dtype)
        ends = ((np.flatnonzero(self.closes[ids]) + 1) * self.dtype.itemsize).tolist()
        ids = ids.tobytes()
        self.pieces.update(zip(pieces, [ids[a:b] for a, b in zip([0, *ends], ends)], strict=True))
