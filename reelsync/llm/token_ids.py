"""Token ids of whole texts, one dictionary look-up a word.

For a tokenizer that drops white space, the ids of a text are those of its words in a row. Words repeat, so
each Python worker keeps the ids of the words that it has met and asks the tokenizers library only for new ones.
"""

from __future__ import annotations

import json

import regex
from tokenizers import Tokenizer

from reelsync.llm.text import KEPT

#: Words and word pieces that a worker remembers; beyond that it starts afresh.
REMEMBERED = 600_000
#: Letters below this one have no combining forms and the same lower case in every library.
PLAIN_BELOW = "İ"


class _Pieces(dict):
    """Ids (little-endian, 4 bytes each) of what the split pattern matches."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        self[piece] = found = b"".join(i.to_bytes(4, "little") for i in ids)
        return found


class WordIds(dict):
    """Ids (little-endian, 4 bytes each) of words given as UTF-8."""

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True  # a special token's name inside a text is ordinary text
        steps = json.loads(tokenizer.to_str())["pre_tokenizer"].get("pretokenizers", [{}])
        if steps[0].get("behavior") != "Removed" or not steps[0].get("invert"):
            raise ValueError(f"{path} doesn't drop white space, so its ids can't be found word by word")
        self.matches = regex.compile(steps[0]["pattern"]["Regex"]).findall
        self.pieces = _Pieces(tokenizer)
        self.vocabulary = tokenizer.get_vocab_size(with_added_tokens=True)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        text = word.decode()
        plain = text.isascii() or max(text) < PLAIN_BELOW
        pieces = self.matches(text.lower()) if plain and text.isprintable() else [text]
        self[word] = found = b"".join([self.pieces[piece] for piece in pieces])
        return found

    def of(self, text: bytes) -> bytes:
        """The ids of a whole text."""
        return b"".join([self[word] for word in text.split()])


def word_ids(path: str) -> WordIds:
    """The worker's dictionary for a tokenizer file; its next tasks find it filled, until one of another kind makes room."""
    if path not in KEPT:
        KEPT.clear()
        KEPT[path] = WordIds(path)
    return KEPT[path]


def vocabulary_size(path: str) -> int:
    return Tokenizer.from_file(path).get_vocab_size(with_added_tokens=True)
