"""Exact token counts of texts and of all their prefixes, without encoding anything twice.

Byte-pair encoding has a useful property: cutting the last token off an encoding
leaves the encoding of the shorter string. So the encoding of a word's first i
symbols is known from its last token alone, and a table of last tokens, filled from
left to right, holds the count at every prefix. The last token at i is the one that
ends there and stays apart from the last token before it; two tokens stay apart when
no merge across their border comes before the merges that built them.

Tables are kept per word, and words that begin alike share them. A text's count is
the sum over its words, and a budget question is a running sum and one look into the
table of the word where the budget ends.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidegraph.llm.words import map_stream, texts
from tidegraph.sources.tables import read_table

LIMIT = 2048
# Words remembered before starting anew; about 150 MB with their tables.
MOST_WORDS = 400_000
NEVER = 1 << 60
# Runs of more symbols get a table of their own: shared prefixes take room by the square of the length.
LONG = 100
ENDINGS = frozenset(".,;:!?")
# Byte-level tokenizers write a byte as the Latin-1 character of its number, and those
# that do not print as the characters from 256 on, in order.
SYMBOLS = {b: 256 + k for k, b in enumerate([*range(33), *range(127, 161), 173])}


@lru_cache(maxsize=1)
def counter_for(path: str) -> PrefixCounter:
    """One counter for all tasks of a Python worker, so that they share its tables."""
    return PrefixCounter(path)


class PrefixCounter:
    """Counts tokens as a ``tokenizers`` BPE file does whose words end at white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        probe = "é".encode().decode("latin-1")
        if [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(" ab, é.")] != ["ab", ",", probe, "."]:
            raise ValueError(f"{path} doesn't make one piece of letters and drop white space")
        self.end = spec["model"]["end_of_word_suffix"] or ""
        self.vocabulary = spec["model"]["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.rank = {pair: k for k, pair in enumerate(pairs)}
        self.made = {a + b: (k, a, b) for (a, b), k in reversed(self.rank.items())}
        self.longest = max(map(len, self.vocabulary))
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile(f"({'|'.join(map(re.escape, special))})")
        self.mark = os.path.commonprefix(special)
        self.apart: dict[tuple[str, str], bool] = {}
        self.whole: dict[str, bool] = {}
        self.usable = {t for t in self.vocabulary if self.is_whole(t)}
        self.prefixes: dict[str, tuple[int, str]] = {}
        self.pieces: dict[str, int] = {}
        self.words: dict[str, int] = {}
        self.long: tuple[str, list[int], list[str]] = "", [0], [""]

    def stay_apart(self, a: str, b: str) -> bool:
        """Whether token ``b`` can follow token ``a`` in an encoding."""
        found = self.apart.get((a, b))
        if found is None:
            found = self.apart[a, b] = self._stay_apart(a, b, NEVER)
        return found

    def _stay_apart(self, a: str, b: str, before: int) -> bool:
        # Takes the merges that built both tokens back, latest first. Each pair met at the border
        # existed until the merge taken back last; a merge across it that was due earlier would have won.
        until_a = until_b = before
        while True:
            across = self.rank.get((a, b), NEVER)
            if across < until_a and across <= until_b and across != before:
                return False
            last_a, last_b = self.made.get(a), self.made.get(b)
            if last_a and (not last_b or last_a[0] > last_b[0]):
                until_a, a = last_a[0], last_a[2]
            elif last_b:
                until_b, b = last_b[0], last_b[1]
            else:
                return True

    def is_whole(self, token: str) -> bool:
        """Whether the token's own symbols are encoded as this one token."""
        found = self.whole.get(token)
        if found is None:
            made = self.made.get(token)
            found = self.whole[token] = made is None or (
                self.is_whole(made[1]) and self.is_whole(made[2]) and self._stay_apart(made[1], made[2], made[0]))
        return found

    def prefix(self, word: str) -> tuple[int, str]:
        """Count and last token of ``word`` as the beginning of a longer word."""
        found = self.prefixes.get(word)
        if found is None:
            start = self._last_start(word, word)
            found = self.prefixes[word] = (self.prefix(word[:start])[0] + 1 if start else 1), word[start:]
        return found

    def _last_start(self, word: str, closed: str) -> int:
        """Where the last token of ``closed`` starts: ``word`` itself, or with the mark of a word's end."""
        usable, apart, prefixes = self.usable, self.apart, self.prefixes
        for start in range(max(0, len(word) - self.longest), len(word)):
            token = closed[start:]
            if token in usable:
                if not start:
                    return 0
                before = (prefixes.get(word[:start]) or self.prefix(word[:start]))[1]
                fits = apart.get((before, token))
                if self.stay_apart(before, token) if fits is None else fits:
                    return start
        raise ValueError(f"no encoding of {word!r}")

    def _long_start(self, piece: str, end: int, closing: str, lasts: list[str]) -> int:
        """Where the last token of ``piece[:end] + closing`` starts, given the last tokens of shorter prefixes."""
        for start in range(max(0, end - self.longest), end):
            token = piece[start:end] + closing
            if token in self.usable and (not start or self.stay_apart(lasts[start], token)):
                return start
        raise ValueError(f"no encoding of {piece[:end]!r}")

    def _count_long(self, piece: str) -> int:
        """Like :meth:`count_piece`, by a table that is filled in a loop and serves the prefixes of the run too."""
        if not self.long[0].startswith(piece):
            counts, lasts = [0], [""]
            for end in range(1, len(piece) + 1):
                start = self._long_start(piece, end, "", lasts)
                counts.append(counts[start] + 1)
                lasts.append(piece[start:end])
            self.long = piece, counts, lasts
        _, counts, lasts = self.long
        return counts[self._long_start(piece, len(piece), self.end, lasts)] + 1

    def count_piece(self, piece: str) -> int:
        """Tokens of one run of letters or signs, written in the tokenizer's own symbols."""
        if len(piece) > LONG:
            return self._count_long(piece)
        found = self.pieces.get(piece)
        if found is None:
            start = self._last_start(piece, piece + self.end)
            found = self.pieces[piece] = (self.prefix(piece[:start])[0] if start else 0) + 1
        return found

    def _count_plain(self, word: str) -> int:
        """Tokens of a normalised word without special strings."""
        head, sign = (word[:-1], word[-1]) if word[-1:] in ENDINGS else (word, "")
        if head.isalpha():
            symbols = head if head.isascii() else head.encode().decode("latin-1").translate(SYMBOLS)
            return self.count_piece(symbols) + (self.count_piece(sign) if sign else 0)
        return sum(self.count_piece(p) for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word))

    def count_word(self, word: str) -> int:
        """Tokens of a part of a text without spaces."""
        plain, found = self.tokenizer.normalizer.normalize_str, 0
        for k, part in enumerate(self.special.split(word) if self.mark in word else [word]):
            found += 1 if k % 2 else self._count_plain(plain(part))
        return found

    def learn(self, words: set[str]) -> None:
        """Fill the tables for new words, normalising them together."""
        if len(self.words) > MOST_WORDS:
            self.words.clear()
            self.pieces.clear()
            self.prefixes.clear()
        words = [w for w in words if w not in self.words]
        joined = " ".join(words)
        plain = self.tokenizer.normalizer.normalize_str(joined).split(" ") if self.mark not in joined else []
        if len(plain) == len(words):
            self.words.update(zip(words, map(self._count_plain, plain)))
        else:  # special strings, or white space other than spaces
            self.words.update((w, self.count_word(w)) for w in words)

    def counts(self, text: str) -> list[int]:
        """Tokens of each part between the text's spaces and newlines."""
        parts = text.replace("\n", " ").split(" ")
        try:
            return list(map(self.words.__getitem__, parts))
        except KeyError:
            self.learn({p for p in parts if p not in self.words} if len(self.words) <= MOST_WORDS else set(parts))
            return list(map(self.words.__getitem__, parts))

    def _fitting_long(self, word: str, budget: int) -> int | None:
        """Length of the longest prefix of ``word`` within the budget; None if its characters don't stand for themselves."""
        plain = self.tokenizer.normalizer.normalize_str
        alone = {c: plain(c) for c in set(word)}
        whole = "".join(map(alone.__getitem__, word))
        pieces = [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(whole)]
        ends = np.cumsum([0, *(len(alone[c].encode()) for c in word)])
        if self.mark in word or whole != plain(word) or sum(map(len, pieces)) != ends[-1]:
            return None
        best, begin, before = 0, 0, 0
        for piece in pieces:
            total = self.count_piece(piece)  # first, so that a long run's prefixes find its table
            short_form = piece.isascii() and piece[0] == "'" and piece[1:].isalpha()  # 're is one piece, 'r are two
            for i in range(int(np.searchsorted(ends, begin, "right")), int(np.searchsorted(ends, begin + len(piece), "right"))):
                cut = int(ends[i]) - begin
                if cut == len(piece):
                    used = total
                elif short_form and cut > 1:
                    used = self.count_piece("'") + self.count_piece(piece[1:cut])
                elif len(piece) > LONG:
                    _, counts, lasts = self.long
                    used = counts[self._long_start(piece, cut, self.end, lasts)] + 1
                else:
                    used = self.count_piece(piece[:cut])
                if before + used <= budget:
                    best = i
            begin, before = begin + len(piece), before + total
        return best

    def fitting_chars(self, text: str, budget: int, counts: list[int] | None = None) -> int:
        """Length of the longest prefix of at most ``budget`` tokens."""
        counts = self.counts(text) if counts is None else counts
        parts, used = text.replace("\n", " ").split(" "), np.cumsum(counts)
        k = int(np.searchsorted(used, budget, "right"))
        if k == len(parts):
            return len(text)
        before, start = int(used[k - 1]) if k else 0, sum(map(len, parts[:k])) + k
        word = parts[k]
        fits = self._fitting_long(word, budget - before) if len(word) > LONG else None
        if fits is None:
            fits = next(i for i in reversed(range(len(word))) if before + self.count_word(word[:i]) <= budget)
        return start + fits


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = LIMIT) -> DataFrame:
    """``id_col, n_bytes, n_tokens, over_limit, fitting_chars`` of each row.

    ``fitting_chars`` is the length of the longest prefix that has at most ``limit``
    tokens. Null and empty texts have no tokens. Special strings inside a text count
    as the tokenizer takes them, one token each. Repeated rows are counted once each;
    an empty table gives an empty result; other columns are ignored.
    """

    def run(batches):
        counter = counter_for(tokenizer)
        for batch in batches:
            raw, n, fits = texts(batch, "text"), [], []
            for text in raw:
                chars = text.decode("utf-8", "replace")
                counts = counter.counts(chars)
                n.append(sum(counts))
                fits.append(len(chars) if n[-1] <= limit else counter.fitting_chars(chars, limit, counts))
            yield {"id": batch.column("id"), "n_bytes": list(map(len, raw)), "n_tokens": n,
                   "over_limit": [k > limit for k in n], "fitting_chars": fits}

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return map_stream(rows, run, "id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long") \
        .withColumnRenamed("id", id_col)


def corpus_token_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Token counts of every document, and which exceed 2,048 tokens."""
    return count_tokens(read_table(spark, table_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
