"""Token counts of whole texts for a byte-level BPE vocabulary, mostly without merging.

A text is first cut into pre-tokens: a word with the space before it, a number, a run of other
characters. Merging never crosses them. Most pre-tokens of running text are whole tokens of the
vocabulary, but being in the vocabulary isn't enough: the merge rules may end in other pieces. So
each string of the vocabulary is encoded once beforehand, and those that come out as one token
are proven. In the documents proven pre-tokens count one each by a table look-up; only the rest
are merged, and each different one once per task while the table has room.
"""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillsight.llm.words import add_columns

# How byte-level BPE vocabularies of this family cut texts; part of the format.
_PRETOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Pre-tokens that each task remembers; longer ones are merged each time.
_REMEMBERED = 500_000
_REMEMBERED_CHARS = 40


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


_LETTERS = str.maketrans({chr(b): c for b, c in byte_letters().items()})


def _merged(tokenizer: Tokenizer, pretoken: str) -> int:
    """Tokens of one pre-token by the merge rules."""
    spelled = pretoken.encode("utf-8", "replace").decode("latin-1").translate(_LETTERS)
    return len(tokenizer.model.tokenize(spelled))


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The strings of the vocabulary that are one pre-token and encode as one token."""
    bytes_of = {c: b for b, c in byte_letters().items()}
    proven = set()
    for spelled in tokenizer.get_vocab(with_added_tokens=False):
        try:
            text = bytes(bytes_of[c] for c in spelled).decode("utf-8")
        except (KeyError, UnicodeDecodeError):
            continue
        if _PRETOKENS.fullmatch(text) and len(tokenizer.model.tokenize(spelled)) == 1:
            proven.add(text)
    return frozenset(proven)


class TokenCounter:
    """Counts tokens of texts. ``definition`` is the tokenizer's JSON; ``whole`` its proven strings."""

    def __init__(self, definition: str, whole: frozenset[str]) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._start = dict.fromkeys(whole, 1)
        self._known = dict(self._start)
        special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self._special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def _look_up(self, pretoken: str) -> int:
        count = _merged(self._tokenizer, pretoken)
        if len(pretoken) <= _REMEMBERED_CHARS:
            if len(self._known) >= _REMEMBERED:
                self._known = dict(self._start)
            self._known[pretoken] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of a text; the vocabulary's special strings in it are one token each."""
        parts = self._special.split(text)
        total = len(parts) - 1
        for part in parts:
            for pretoken in map(regex.Match.group, _PRETOKENS.finditer(part)) if len(part) > 1 << 20 else _PRETOKENS.findall(part):
                total += self._known.get(pretoken) or self._look_up(pretoken)
        return total


@lru_cache(maxsize=2)
def _counter(definition: str, whole: frozenset[str]) -> TokenCounter:
    return TokenCounter(definition, whole)


def count_tokens(docs: DataFrame, vocabulary: str | Path, limit: int = 1024) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``.

    ``vocabulary`` is a tokenizer file of the driver; executors get its content. A null or empty
    text has 0 of both.
    """
    definition = Path(vocabulary).read_text("utf-8")
    # Bounded by the vocabulary, not by the documents.
    shared = docs.sparkSession.sparkContext.broadcast(
        (definition, whole_tokens(Tokenizer.from_str(definition)))
    )

    def counts(texts: list[str]) -> dict[str, list[int]]:
        counter = _counter(*shared.value)
        return {"n_tokens": [counter.count(t) for t in texts]}

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    return add_columns(sized, counts, {"n_tokens": "bigint"}).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
