"""Token ids of whole texts by a byte-level BPE vocabulary file of the tokenizers library."""

from __future__ import annotations

import os
import struct

from dwellspark.llm.common import worker_value

VOCABULARY = "byte_bpe_50k.json"
KEPT_WORDS = 200_000     # words whose ids a Python worker keeps; others are encoded each time


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordIds(dict):
    """Ids, as little-endian 32-bit bytes, of what follows each space of a text.

    The vocabulary's split rule always starts a new piece at a space between two words, so a text's
    ids are those of its words put together. A string stands for itself with the space before it, a
    tuple of one string for a text's start, which has none. A value of None means that white space
    touches the word's ends, where the rule looks further than the word.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = self.tokenizer.model.tokenize
        self.line_end = self.whole("\n")

    def whole(self, text: str) -> bytes:
        return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)    # for a few ids much faster than by an array

    def __missing__(self, key: str | tuple[str]) -> bytes | None:
        word, space = (key, " ") if isinstance(key, str) else (key[0], "")
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        if "\n" in word:
            lines = word.split("\n")
            if all(line and not line[0].isspace() and not line[-1].isspace() for line in lines):
                return self.line_end.join(map(self.__getitem__, [lines[0] if space else (lines[0],), *zip(lines[1:])]))
        if word[-1] in ".," and word[:-1].isalpha():
            return self[word[:-1] if space else (word[:-1],)] + self[(word[-1],)]
        if word.isascii() and word.isalpha():
            # The split rule leaves such a word whole, so the model can take it at once, with Ġ for the space.
            ids = self._packed([t.id for t in self.pieces("Ġ" + word if space else word)])
        else:
            ids = self.whole(space + word)
        if len(self) < KEPT_WORDS:
            self[key] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a text, four bytes each; nothing for null."""
        if not text:
            return b""
        words: list = text.split(" ")
        words[0] = (words[0],)
        try:
            return b"".join(map(self.__getitem__, words))
        except TypeError:    # a None among them
            return self.whole(text)


def word_ids(path: str) -> WordIds:
    """The worker's own encoder for a vocabulary file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return worker_value(f"word_ids {path}", lambda: WordIds(path))
