"""Byte-pair encoding and decoding with a tokenizer's vocabulary and merges.

The encoding of a prefix ends in one token, and the rest of it is the encoding
of the shorter prefix before that token.  So a word is encoded from left to
right by keeping the last token of every prefix: it is the token that ends there
and fits behind the last token of the prefix it leaves.  Distinct words
form a trie that is walked depth first, so that a prefix that many words share is
worked out once.  The trie is kept flat, as the sorted list of words: the next word
leaves the path of the one before it where their common prefix ends.

The tokenizer file's own normalizer and splitting rules cut texts into words.
"""

from __future__ import annotations

import itertools
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Distinct words whose ids a task keeps at a time, and stretches between blanks, these twice
# over; and the characters of the texts it works on at a time.
KEPT_WORDS, BLOCK_CHARS = 150_000, 1 << 18
# Letters at the end of a prefix by which tokens are looked up.
END_LETTERS = 4
# Letters of a long word between two prefixes that are always worked out.
STEP = 64


class TrieEncoder:
    """Encodes texts as the tokenizer described by ``definition`` (its JSON) does."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        model, added = data["model"], data["added_tokens"]
        self.tokenizer = Tokenizer.from_str(definition)
        self.suffix = model.get("end_of_word_suffix") or ""
        self.vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in added}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if added else None
        self.rank: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[str, str]] = {}
        for i, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self.rank[a, b] = i
            self.parts.setdefault(a + b, (a, b))
        # The sizes of the tokens with a given end of up to END_LETTERS letters, longest first.
        sizes: dict[str, set[int]] = {}
        for token in self.vocab:
            plain = token.removesuffix(self.suffix) if self.suffix else token
            sizes.setdefault(plain[-END_LETTERS:] + token[len(plain):], set()).add(len(plain))
        self.sizes = {end: sorted(found, reverse=True) for end, found in sizes.items()}
        self.candidates: dict[tuple[str, str], list[int]] = {}
        self.fits = lru_cache(1 << 18)(self._fits)
        self.edges = {0: lru_cache(None)(lambda t: self._edge(t, 0)),
                      1: lru_cache(None)(lambda t: self._edge(t, 1))}
        self.kept: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.known: dict[str, bytes] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The pieces at one end of ``token`` while it is being merged, each with the
        rank of the merge that takes it up."""
        out, until = [], float("inf")
        while True:
            out.append((token, until))
            if token not in self.parts:
                return out
            until, token = self.rank[self.parts[token]], self.parts[token][side]

    def _fits(self, left: str, right: str) -> bool:
        """Whether the two tokens stay apart: no merge joins pieces across their border
        before both pieces are taken up on their own sides."""
        for a, a_until in self.edges[1](left):
            for b, b_until in self.edges[0](right):
                rank = self.rank.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def _last(self, word: str, n: int, tokens: list[tuple[str, int] | None], end: str) -> tuple[str, int]:
        """The last token of the encoding of the first ``n`` letters, and how many it covers.
        ``tokens`` has the same for shorter prefixes, as far as anything has asked for them;
        ``end`` marks a whole word."""
        close = word[max(0, n - END_LETTERS):n]
        sizes = self.candidates.get((close, end))
        if sizes is None:
            sizes = self.candidates[close, end] = sorted(
                {size for i in range(len(close)) for size in self.sizes.get(close[i:] + end, ())}, reverse=True)
        vocab = self.vocab
        for size in sizes:
            if size <= n:
                token = word[n - size:n] + end
                if token in vocab:
                    at = n - size
                    if not at:
                        return token, size
                    before = tokens[at]
                    if before is None:
                        before = tokens[at] = self._last(word, at, tokens, "")
                    if self.fits(before[0], token):
                        return token, size
        raise ValueError(f"no token for {word[n - 1]!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each distinct word, as 32-bit integers."""
        found: dict[str, bytes] = {}
        before, tokens = "", [None]  # the last tokens of prefixes on the path of the word before
        for word in sorted(set(words)):
            shared, most = 0, min(len(before), len(word)) - 1
            while shared < most and before[shared] == word[shared]:
                shared += 1
            tokens[shared + 1:] = [None] * (len(word) - shared - 1)
            if len(word) > STEP:
                for n in range(STEP, len(word), STEP):  # so that no call goes deeper than this
                    tokens[n] = tokens[n] or self._last(word, n, tokens, "")
            token, size = self._last(word, len(word), tokens, self.suffix)
            ids, at = [self.vocab[token]], len(word) - size
            while at:
                token, size = tokens[at]
                ids.append(self.vocab[token])
                at -= size
            found[word], before = array("i", ids[::-1]).tobytes(), word
        return found

    def _words(self, stretch: str) -> list[str | int]:
        """The words of a stretch of text, and the ids of special tokens in it."""
        out: list[str | int] = []
        for piece in self.cut.split(stretch) if self.cut else [stretch]:
            if piece in self.special:
                out.append(self.special[piece])
            elif piece:
                plain = self.tokenizer.normalizer.normalize_str(piece)
                out += [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain) if w]
        return out

    def _split(self, stretches: list[str]) -> list[list[str | int]]:
        """``_words`` of many stretches at once, which have no blanks or special tokens inside."""
        plain = self.tokenizer.normalizer.normalize_str(" ".join(stretches))
        ends = list(itertools.accumulate(len(p) + 1 for p in plain.split(" ")))
        if len(ends) != len(stretches):  # the normalizer doesn't keep them apart
            return [self._words(s) for s in stretches]
        out: list[list[str | int]] = [[] for _ in stretches]
        at, end = 0, ends[0]
        for word, (start, _) in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain):
            while start >= end:
                at += 1
                end = ends[at]
            out[at].append(word)
        return out

    def _word_ids(self, words: set[str]) -> dict[str, bytes]:
        """The ids of ``words``, of which those of earlier blocks are known."""
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        self.known |= self.encode_words(words.difference(self.known))
        return self.known

    def _keep(self, stretches: set[bytes]) -> None:
        """Work out the ids of ``stretches`` that are not kept yet."""
        if len(self.kept) > KEPT_WORDS:
            self.kept, self.older = {}, self.kept
        new = stretches.difference(self.kept)  # unlike ``- self.kept.keys()``, this doesn't walk all that is kept
        again = new & self.older.keys()
        self.kept |= {s: self.older[s] for s in again}
        new = list(new - again)
        if not new:
            return
        joined = b" ".join(new).decode()
        texts = joined.split(" ")
        if joined.split() == texts and not (self.cut and self.cut.search(joined)):
            split = self._split(texts)
        else:  # other blanks or special tokens stand in some
            split = [self._words(text) for text in texts]
        ids = self._word_ids({w for words in split for w in words if isinstance(w, str)})
        for stretch, words in zip(new, split):
            self.kept[stretch] = ids[words[0]] if len(words) == 1 and isinstance(words[0], str) else b"".join(
                [ids[w] if isinstance(w, str) else array("i", (w,)).tobytes() for w in words])

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, as 32-bit integers."""
        block: list[list[bytes]] = []
        size = 0
        for text in texts:
            block.append((text or "").encode().split())
            size += len(text or "")
            if size >= BLOCK_CHARS:
                yield from self._block(block)
                block, size = [], 0
        yield from self._block(block)

    def _block(self, block: list[list[bytes]]) -> Iterator[bytes]:
        self._keep({s for words in block for s in words})
        for words in block:
            yield b"".join(map(self.kept.__getitem__, words))


@lru_cache(2)
def _encoder(definition: str) -> TrieEncoder:
    return TrieEncoder(definition)


def _definition(tokenizer_file: str) -> str:
    """The tokenizer's JSON, read on the driver; it travels to the tasks with the function."""
    return Path(tokenizer_file).read_text(encoding="utf-8")


def encode(text: Column, tokenizer_file: str) -> Column:
    """The token ids of ``text`` (array<int>), without added start or end tokens.

    Blanks separate words and are not encoded; a null or blank text has no ids.
    The names of special tokens in a text stand for those tokens.
    """
    definition = _definition(tokenizer_file)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        flat, ends = bytearray(), [0]  # one buffer for all ids: a batch is large enough as it is
        for row in _encoder(definition).encode(t.as_py() for t in texts):
            flat += row
            ends.append(len(flat) // 4)
        values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(flat)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return ids(text)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The tokens of ``ids`` joined by one space; null or no ids give an empty text."""
    data = json.loads(_definition(tokenizer_file))
    by_id = {i: t for t, i in data["model"]["vocab"].items()} | {t["id"]: t["content"] for t in data["added_tokens"]}
    names = json.dumps([by_id.get(i) for i in range(max(by_id) + 1)])
    tokens = F.from_json(F.lit(names), "array<string>")  # a constant, parsed once while planning
    return F.coalesce(F.array_join(F.transform(ids, lambda i: F.get(tokens, i)), " "), F.lit(""))
