"""Token ids of whole texts, fast enough for a corpus.

The tokenizer drops white space and never merges across it, so the ids of a text are the
ids of its words in order. Words repeat: each worker process remembers the ids of those it
has met and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import os
import sys
import types
from unicodedata import category, is_normalized

import numpy as np
import regex

# Entries remembered before a table is emptied, about 150 MB each.
MAX_WORDS = 700_000
MAX_PIECES = 700_000


def default_tokenizer_path() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def worker_state() -> dict:
    """A dictionary that outlives a task and is shared by all tasks of one Python worker."""
    name = "_stationflow_worker_state"
    return sys.modules.setdefault(name, types.ModuleType(name)).__dict__


# How the tokenizer splits normalized text: contractions, runs of letters, single digits,
# runs of other characters.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class _Pieces(dict):
    """Ids of one normalized piece, as little-endian uint32 bytes."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenize = tokenizer.model.tokenize
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, piece: str) -> bytes:
        # Printable ASCII stands for itself in the model's alphabet of bytes.
        mapped = [piece] if piece.isascii() and piece.isprintable() else [p for p, _ in self.split(piece)]
        ids = np.array([t.id for p in mapped for t in self.tokenize(p)], "<u4").tobytes()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


class _Words(dict):
    """Ids of one word (a run without spaces), as little-endian uint32 bytes."""

    def __init__(self, tokenizer):
        super().__init__({"": b""})
        self.tokenizer = tokenizer
        self.pieces = _Pieces(tokenizer)
        self.normalize = tokenizer.normalizer.normalize_str

    def __missing__(self, word: str) -> bytes:
        if "<|" in word:  # may hold a special token, which only the whole tokenizer finds
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        else:
            # Python lower-cases a final capital sigma differently and may not know the newest letters.
            plain = word.isascii() or (is_normalized("NFC", word) and "\u03a3" not in word and not any(category(c) == "Cn" for c in word))
            pieces = PIECES.findall(word.lower() if plain else self.normalize(word))
            ids = self.pieces[pieces[0]] if len(pieces) == 1 else b"".join([self.pieces[p] for p in pieces])
        if len(word) <= 64:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts with the tokenizer file at ``path`` (normalize, split, BPE; no post-processing).

    For tokenizers whose normalizer and splitter treat white space as a separator only.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._words = _Words(Tokenizer.from_file(path))

    @staticmethod
    def of_worker(path: str) -> TextEncoder:
        """The encoder of this worker process, made on first use."""
        encoders = worker_state().setdefault("text_encoders", {})
        if path not in encoders:
            encoders[path] = TextEncoder(path)
        return encoders[path]

    def encode(self, text: str | None) -> bytes:
        """All ids of ``text`` as little-endian uint32 bytes; empty for a null or blank text."""
        if not text:
            return b""
        words = self._words
        if len(words) > MAX_WORDS:
            words.clear()
            words[""] = b""
        if len(words.pieces) > MAX_PIECES:
            words.pieces.clear()
        return b"".join([words[w] for w in text.replace("\n", " ").split(" ")])
