"""Token counts of whole documents, huge ones included.

A huge document is encoded in overlapping chunks. Inside each overlap the two
encodings are aligned at a token both have at the same place: up to it the
earlier chunk counts, from it on the later one. As a byte-pair encoding is right
when every two neighbouring tokens are, the sum is the count of the whole text.
Where an overlap holds no such token it is widened. Shorter documents are
counted from their runs between white space, each encoded once per slice, or
whole where a tokenizer keeps white space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridewise.llm.bpe_codec import SLICE, RunEncoder, load_tokenizer

CHUNK = 8192
OVERLAP = 128
TOGETHER = 8
HUGE = 4 * CHUNK


def common_boundary(earlier: list, earlier_from: int, later: list, later_from: int,
                    margin: int) -> tuple[int, int] | None:
    """Places, in each chunk's tokens, of a token that both have and that begins a character.

    Tokens are (id, (first, end)) with offsets from the chunk's own start. The
    token lies ``margin`` characters or more inside both chunks, so that neither
    edge has cut a special token there.
    """
    def begins(tokens: list, at: int) -> bool:
        return at == 0 or tokens[at - 1][1][1] <= tokens[at][1][0]

    shift = later_from - earlier_from
    at, places = len(earlier) - 1, {}
    while at > 0 and earlier[at][1][0] >= shift:
        token, (a, b) = earlier[at]
        if begins(earlier, at):
            places[token, a - shift, b - shift] = at
        at -= 1
    for k, (token, (a, b)) in enumerate(later):
        if b + shift > earlier[-1][1][1] - margin:
            break
        if k and a >= margin and (token, a, b) in places and begins(later, k):
            return places[token, a, b], k
    return None


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of ``text``, holding the tokens of a few chunks at a time."""
    starts = range(0, max(1, len(text) - overlap), chunk)
    encoded = (found for k in range(0, len(starts), TOGETHER) for found in tokenizer.encode_batch(
        [text[a:a + chunk + overlap] for a in starts[k:k + TOGETHER]], add_special_tokens=False))
    margin = max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    total, skipped = 0, 0
    first = next(encoded)
    before, before_from = list(zip(first.ids, first.offsets)), 0
    for start, found in zip(starts[1:], encoded):
        tokens, begin, width = list(zip(found.ids, found.offsets)), start, overlap
        while True:
            if not before:
                met = (0, 0) if begin == start else None
            else:
                met = common_boundary(before, before_from, tokens, begin, margin) if tokens else None
            if met and met[0] >= skipped:
                total += met[0] - skipped
                skipped = met[1]
                break
            width *= 2
            end = start + chunk + overlap
            begin = max(before_from, start - width)
            if begin == before_from:  # no token in common: the two chunks become one
                whole = tokenizer.encode(text[begin:end], add_special_tokens=False)
                tokens = list(zip(whole.ids, whole.offsets))
                break
            found = tokenizer.encode(text[begin:end], add_special_tokens=False)
            tokens = list(zip(found.ids, found.offsets))
        before, before_from = tokens, begin
    return total + len(before) - skipped


def text_counter(tokenizer, huge: int = HUGE) -> Callable[[list[str]], list[int]]:
    """A function from texts to their numbers of tokens."""
    encoder = RunEncoder(tokenizer)

    def count(texts: list[str]) -> list[int]:
        runs = iter(encoder.learn([t for t in texts if len(t) <= huge]) if encoder.by_run else [])
        counts = []
        for text in texts:
            if len(text) > huge:
                counts.append(count_in_chunks(tokenizer, text))
            elif encoder.by_run:
                counts.append(len(b"".join(map(encoder.ids.__getitem__, next(runs)))) // 4)
            else:
                counts.append(len(encoder.plain(text)))
        return counts

    return count


def with_token_counts(documents: DataFrame, tokenizer_path: str, text_col: str = "text",
                      output: str = "n_tokens") -> DataFrame:
    """Append the number of tokens, without added special tokens; 0 for a NULL text."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = text_counter(load_tokenizer(tokenizer_path))
        for texts in batches:
            numbers, left = [], iter(texts)
            while some := list(islice(left, SLICE)):
                numbers.extend(count(some))
            yield pd.Series(numbers, dtype="int64")

    return documents.withColumn(output, counted(F.coalesce(F.col(text_col), F.lit(""))))
