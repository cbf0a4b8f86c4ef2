"""Token ids of whole documents, by a public tokenizer file.

The tokenizers library spends most of its time on words it has seen before. Its vocabulary file
drops white space and never joins what white space separates, so a text's ids are those of its words,
one after the other, and a word's ids can be kept.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

KEPT_WORDS = 500_000
#: Plain words that one call of the tokenizer takes together.
WORDS_PER_CALL = 50
#: Lower-case letters up to U+00FF, in UTF-8: they need no normalising, and stay together.
PLAIN_WORD = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
#: Such a word before ASCII punctuation, which the tokenizer splits off; an apostrophe may start an ending like 's.
ENDED_WORD = re.compile(rb"((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+)([!-&(-/:-@\[-`{-~]+)")
#: First bytes of the combining marks that may join a letter before them.
MARKS = re.compile(rb"[\xcc\xcd]")


class WordTokenizer:
    """Texts to little-endian unsigned 32-bit ids. Only for tokenizer files that drop white space."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True  # in a text, a special token's name is ordinary text
        if self.whole.encode("a b", add_special_tokens=False).ids != self.whole.encode(" a\n b ", add_special_tokens=False).ids:
            raise ValueError(f"{path}: this tokenizer does not drop white space")
        self.plain = Tokenizer(Tokenizer.from_file(path).model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.stop = self.plain.encode(";", add_special_tokens=False).ids[0]
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        documents = []
        for text in texts:
            content = text.encode("utf-8", "replace")
            documents.append((content if MARKS.search(content) else content.lower()).split())
        seen = set().union(*documents)
        if len(self.known) + len(seen) > KEPT_WORDS:
            self.known.clear()
        new = seen.difference(self.known)
        ended = [found.group(0, 1, 2) for found in map(ENDED_WORD.fullmatch, new) if found]
        parts = new.difference(w for w, _, _ in ended).union(*(pair[1:] for pair in ended)).difference(self.known)
        plain = set(filter(PLAIN_WORD.fullmatch, parts))
        self.learn_plain(list(plain))
        self.learn(list(parts - plain))
        self.known.update((w, self.known[word] + self.known[end]) for w, word, end in ended)
        return (b"".join(map(self.known.__getitem__, words)) for words in documents)

    def learn(self, words: list[bytes]) -> None:
        found = self.whole.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(words, found))

    def learn_plain(self, words: list[bytes]) -> None:
        """Many words a call, with a semicolon after each: no letters ever give its id."""
        groups = [words[k : k + WORDS_PER_CALL] for k in range(0, len(words), WORDS_PER_CALL)]
        found = self.plain.encode_batch_fast([(b" ; ".join(g) + b" ;").decode() for g in groups], add_special_tokens=False)
        for group, encoded in zip(groups, found):
            ids = np.array(encoded.ids, dtype="<u4")
            ends, raw = (4 * np.flatnonzero(ids == self.stop)).tolist(), ids.tobytes()
            self.known.update((w, raw[start:end]) for w, start, end in zip(group, [0, *(e + 4 for e in ends)], ends))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs, without threads of its own: a task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def token_bytes(texts: Iterable[str | None], path: str, end_id: int, at_once: int = 256) -> Iterator[bytes]:
    """Each text's ids and the end mark, in order; a null text has the end mark alone."""
    tokenizer, end, texts = word_tokenizer(path), end_id.to_bytes(4, "little"), list(texts)
    for k in range(0, len(texts), at_once):
        for ids in tokenizer.encode([t or "" for t in texts[k : k + at_once]]):
            yield ids + end
