"""Token ids of whole texts by a byte-pair tokenizer whose tokens never span white space.

Most running text consists of words seen before, so ids are looked up word by word; new words in
Latin script are merged by tiktoken from the tokenizer's own vocabulary, all others by the tokenizer
itself. The ids equal those of encoding the text as a whole; texts that spell a special token are.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np

CACHED_WORDS = 300_000
END = "\x01"  # stands for the end of a word inside tiktoken; texts that hold it take the other path
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_of_letter() -> dict[str, int]:
    """The letters that byte-level vocabularies print for each byte: itself if visible, else from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordIds(dict):
    """Maps a word to its token ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values() if token.special]
        self.tokenizer.encode_special_tokens = True  # words are plain text
        letters, ranks = _byte_of_letter(), {}
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        for token, rank in vocabulary.items():
            body, end = (token[:-4], END) if token.endswith("</w>") else (token, "")
            ranks[bytes(letters[c] for c in body) + end.encode()] = rank
        ranks[END.encode()] = len(vocabulary)  # never left over: every byte merges with the end
        self.merge = tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.parts = regex.compile(SPLIT).findall

    def __missing__(self, word: str) -> bytes:
        try:
            word.encode("latin-1")
            plain = END not in word
        except UnicodeEncodeError:
            plain = False
        if plain:
            low = word.lower()
            ids = self.merge(low + END if low.isalpha() else "".join(p + END for p in self.parts(low)))
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        found = np.array(ids, "<u4").tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = found
        return found

    def of_text(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            self.tokenizer.encode_special_tokens = False
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            self.tokenizer.encode_special_tokens = True
            return np.array(ids, "<u4").tobytes()
        try:
            text.encode("latin-1")
            text = text.lower()  # the tokenizer ignores case; fewer distinct words to remember
        except UnicodeEncodeError:
            pass
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(1)
def word_ids(path: str) -> WordIds:
    """One table per worker process and tokenizer file."""
    return WordIds(path)
