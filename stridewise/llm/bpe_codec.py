"""Byte-pair encoding and decoding that can take texts of any length apart.

Where white space only separates words, each run between white space is encoded
on its own, once for all its occurrences in a slice of documents. A run longer
than ``LEAF`` (or a long text, for tokenizers that do keep white space) is halved
until its parts are short, and the parts are encoded together in the library's
threads. Each join is then mended: a window around it is encoded again, and
widened until it shares a token with the left side and one with the right side,
at the same places. What lies between those tokens is taken from the window.

That gives the library's own result, because a byte-pair encoding is right as
soon as every two neighbouring tokens are, and each pair comes whole from one
encoding.
"""

from __future__ import annotations

import hashlib
import re
import struct
import sys
from collections.abc import Iterator
from itertools import islice
from types import ModuleType
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAF = 512
WINDOW = 64
SLICE = 100
KNOWN_RUNS = 150_000
AT_ONCE = 4096
KEPT_TOKENIZER = "stridewise_kept_tokenizer"

MARK_BEHIND_WORD = re.compile(rb"[.,](?<=[a-z].)(?=[ \n])")

# one token: id, first character, character after the last
Token = tuple[int, int, int]


def load_tokenizer(path: str):
    """The tokenizer of a tokenizers .json file, without truncation or padding.

    The library's threads never give back what they hold for a tokenizer, so a
    Python worker loads one and keeps it for all its tasks. It is kept in a module
    of its own, as this one's globals arrive anew with every task.
    """
    from tokenizers import Tokenizer

    kept = vars(sys.modules.setdefault(KEPT_TOKENIZER, ModuleType(KEPT_TOKENIZER)))
    if kept.get("path") != path:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        kept.update(path=path, tokenizer=tokenizer)
    return kept["tokenizer"]


def space_only_separates(tokenizer) -> bool:
    """Whether white space leaves no trace in the tokens around it."""
    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    apart = ids("ab") + ids("cd.") + ids("7")
    return apart == ids("ab cd. 7") == ids(" \nab\t cd.\r\n\n7 ") and not ids(" \n")


def encode_at(tokenizer, text: str, start: int, end: int) -> list[Token]:
    found = tokenizer.encode(text[start:end], add_special_tokens=False)
    return [(i, start + a, start + b) for i, (a, b) in zip(found.ids, found.offsets)]


def starts_character(tokens: list[Token], at: int) -> bool:
    """False for a token that continues a character begun by the token before."""
    return at == 0 or tokens[at - 1][2] <= tokens[at][1]


def join_halves(tokenizer, text: str, left: list[Token], right: list[Token], start: int, end: int) -> list[Token]:
    """Tokens of text[start:end] from those of its two parts."""
    width = WINDOW
    while left and right:
        i = max(0, len(left) - width)
        while not starts_character(left, i):
            i -= 1
        j = min(len(right), width)
        window_from = left[i][1] if i else start
        window_to = right[j - 1][2] if j < len(right) else end
        window = encode_at(tokenizer, text, window_from, window_to)
        if i == 0 or window[:1] == left[i:i + 1]:
            if j == len(right):
                return left[:i] + window
            there = {t: v for v, t in enumerate(right[:j]) if starts_character(right, v)}
            for u in range(len(window) - 1, 0, -1):
                v = there.get(window[u])
                if v is not None and starts_character(window, u):
                    return left[:i] + window[:u] + right[v:]
        width *= 2
    return encode_at(tokenizer, text, start, end)


def encode_tree(tokenizer, text: str, leaf: int = LEAF) -> list[Token]:
    """Tokens of ``text``: its halves, halved again down to ``leaf`` characters, joined upwards."""
    cuts = [0, len(text)]
    while max(b - a for a, b in zip(cuts, cuts[1:])) > leaf:
        cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts, cuts[1:]))})
    parts = tokenizer.encode_batch([text[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
    level = [([(i, a + x, a + y) for i, (x, y) in zip(p.ids, p.offsets)], a, b)
             for p, a, b in zip(parts, cuts, cuts[1:])]
    while len(level) > 1:
        pairs = zip(level[::2], level[1::2])
        joined = [(join_halves(tokenizer, text, x, y, a, b), a, b) for (x, a, _), (y, _, b) in pairs]
        level = joined + level[len(level) // 2 * 2:]
    return level[0][0]


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class RunEncoder:
    """Encodes texts run by run, keeping what it knows about each run.

    ``ids`` has each known run's ids as little-endian unsigned 32-bit integers.
    For tokenizers without a decoder ``decoded`` has its tokens, each followed by
    the space that decoding puts between tokens.
    """

    def __init__(self, tokenizer, leaf: int = LEAF) -> None:
        self.tokenizer, self.leaf = tokenizer, leaf
        self.by_run = space_only_separates(tokenizer)
        self.ids: dict[bytes, bytes] = {}
        self.decoded: dict[bytes, bytes] | None = None
        if self.by_run and tokenizer.decoder is None:
            self.decoded = {}
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        self.shown = [f"{tokenizer.id_to_token(i)} ".encode() for i in range(size)] if self.by_run else []
        self.added = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]

        def same(one: str, other: list[str]) -> bool:
            return self.plain(one) == [i for part in other for i in self.plain(part)]

        self.plainer = self.by_run and same("ABC", ["abc"]) and same("abc. ab,", ["abc", ".", "ab", ","])

    def plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def runs(self, text: str) -> list[bytes]:
        """The text's runs; where that changes no token, in lower case and without the mark behind a word.

        Lower case is left alone where it would make a special token, or join
        with a combining accent into another character.
        """
        raw = text.encode()
        if self.plainer:
            low = raw.lower()
            whole = raw.isascii() or is_normalized("NFC", text) and is_normalized("NFC", low.decode())
            if whole and not any(a in low for a in self.added):
                raw = MARK_BEHIND_WORD.sub(rb" \g<0>", low)
        return raw.split()

    def keep(self, run: bytes, ids: list[int]) -> None:
        self.ids[run] = packed(ids)
        if self.decoded is not None:
            self.decoded[run] = b"".join([self.shown[i] for i in ids])

    def learn(self, texts: list[str]) -> list[list[bytes]]:
        """The runs of each text, all of them known afterwards."""
        split = [self.runs(text) for text in texts]
        if len(self.ids) > KNOWN_RUNS:
            self.ids.clear()
            if self.decoded is not None:
                self.decoded.clear()
        new = list(set().union(*split).difference(self.ids))
        short = [run for run in new if len(run) <= self.leaf]
        for k in range(0, len(short), AT_ONCE):  # the library's results take far more room than the ids
            runs = short[k:k + AT_ONCE]
            found = self.tokenizer.encode_batch_fast([run.decode() for run in runs], add_special_tokens=False)
            for run, encoding in zip(runs, found):
                self.keep(run, encoding.ids)
        for run in new:
            if len(run) > self.leaf:
                self.keep(run, [t[0] for t in encode_tree(self.tokenizer, run.decode(), self.leaf)])
        return split

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """For each text its ids, packed, and the text decoded from them."""
        if not self.by_run:
            for text in texts:
                ids = [t[0] for t in encode_tree(self.tokenizer, text, self.leaf)]
                yield packed(ids), self.tokenizer.decode(ids, skip_special_tokens=False)
            return
        for runs in self.learn(texts):
            ids = b"".join(map(self.ids.__getitem__, runs))
            if self.decoded is not None:
                yield ids, b"".join(map(self.decoded.__getitem__, runs))[:-1].decode()
            else:
                yield ids, self.tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


def with_tokens(documents: DataFrame, tokenizer_path: str, text_col: str = "text",
                output: str = "tokens", keep_ids: bool = True) -> DataFrame:
    """Append a struct: ``ids``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.

    Ids are those the library gives for the whole text without added special
    tokens; the hashes cover the ids as little-endian unsigned 32-bit integers
    and the text decoded from them. A NULL text is encoded as an empty one.
    ``keep_ids=False`` leaves the ids out.
    """

    @F.pandas_udf("ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string")
    def codec(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = RunEncoder(load_tokenizer(tokenizer_path))
        for texts in batches:
            rows, left = [], iter(texts)
            while some := list(islice(left, SLICE)):
                for raw, decoded in encoder.encode(some):
                    ids = np.frombuffer(raw, "<i4") if keep_ids else None
                    rows.append((ids, len(raw) // 4, hashlib.sha256(raw).hexdigest(),
                                 hashlib.sha256(decoded.encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["ids", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.withColumn(output, codec(F.coalesce(F.col(text_col), F.lit(""))))
