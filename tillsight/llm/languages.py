"""The language of documents: first its family, then one language of that family.

A text is described by the frequencies of its letter triples, hashed into a fixed number of
cells; whatever isn't a letter separates words. A linear support vector machine per family tells
that family from all others. Within a family there is one machine for each pair of languages;
each gives its vote, and the language with the most votes wins, ties going to the larger sum of
margins. So closely related languages are told apart by machines that saw only those two.

The machines learn on the driver from a bounded sample: about ``SAMPLE`` documents, as many of each
language, picked by a hash of their ids.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.quality import held_out
from tillsight.llm.words import add_columns, code_points, cut, from_table, mix

CELLS = 1024
SAMPLE = 15_000
# Of one language, however few there are.
LANGUAGE_SAMPLE = 1500
COST = 10.0
UNKNOWN = "und"

# Families of languages by ISO 639-1 code. A language that isn't here is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt ug uz",
    "indic": "as bn gu hi mr ne pa sd si ur",
    "iranian": "fa ku ps tg",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt ti",
    "malayic": "id jv ms su tl",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def _letter_table() -> np.ndarray:
    """Lower-case code of each letter of the first planes; 0 for all other characters."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x20000)], np.uint32)


_LETTERS = _letter_table()


def letter_triples(text: str) -> np.ndarray:
    """Square roots of the shares of the text's letter triples by cell; all 0 without a letter."""
    counts = np.zeros(CELLS)
    for piece in cut(text):
        letters = from_table(code_points(piece), _LETTERS, lambda high: high)
        letters = np.concatenate(([0], letters, [0])).astype(np.uint64)
        # Runs of other characters are one separator.
        letters = letters[np.concatenate(([True], (letters[1:] > 0) | (letters[:-1] > 0)))]
        if len(letters) > 2:
            triples = letters[:-2] | letters[1:-1] << np.uint64(21) | letters[2:] << np.uint64(42)
            counts += np.bincount((mix(triples) % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
    return np.sqrt(counts / max(1.0, counts.sum()))


def fit_machine(rows: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss.

    Newton steps: each solves least squares on the rows that the last step left inside the margin.
    """
    inputs = np.column_stack((rows, np.ones(len(rows))))
    sign = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    cost = COST * len(rows) * share
    weights = np.zeros(inputs.shape[1])
    inside = np.ones(len(rows), bool)
    for _ in range(30):
        active = inputs[inside] * cost[inside, None]
        weights = np.linalg.solve(
            active.T @ inputs[inside] + np.eye(len(weights)), active.T @ sign[inside]
        )
        now = sign * (inputs @ weights) < 1
        if (now == inside).all():
            break
        inside = now
    return weights


class LanguageModel:
    """Machines for families and for pairs of languages, fitted on rows of letter triples."""

    def __init__(self, rows: np.ndarray, langs: list[str]) -> None:
        langs_array = np.array(langs, object)
        members = defaultdict(list)
        for lang in sorted(set(langs)):
            members[_FAMILY_OF.get(lang.split("-")[0].lower(), lang)].append(lang)
        self._members = list(members.values())
        self._families = np.array([
            fit_machine(rows, np.isin(langs_array, group)) for group in self._members
        ])
        self._pairs = {}
        for group in self._members:
            for a, b in combinations(group, 2):
                both = (langs_array == a) | (langs_array == b)
                self._pairs[a, b] = fit_machine(rows[both], langs_array[both] == a)

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence (0 to 1) of each row."""
        inputs = np.column_stack((rows, np.ones(len(rows))))
        margins = inputs @ self._families.T
        family = margins.argmax(axis=1)
        sure = 1 / (1 + np.exp(-2 * margins.max(axis=1)))
        lang = np.empty(len(rows), object)
        for i, group in enumerate(self._members):
            mine = np.flatnonzero(family == i)
            votes, sums = np.zeros((2, len(mine), len(group)))
            for (a, first), (b, second) in combinations(enumerate(group), 2):
                margin = inputs[mine] @ self._pairs[first, second]
                votes[:, a] += margin > 0
                votes[:, b] += margin <= 0
                sums[:, a] += np.tanh(margin)
                sums[:, b] -= np.tanh(margin)
            best = (votes + sums / (2 * len(group))).argmax(axis=1)
            lang[mine] = np.array(group, object)[best]
            if len(group) > 1:
                won = sums[np.arange(len(mine)), best] / (len(group) - 1)
                sure[mine] *= (1 + np.clip(won, -1, 1)) / 2
        return lang, sure


def _sample(docs: DataFrame, size: int) -> DataFrame:
    """About ``size`` documents with text, spread over the languages, never from the held-out ones."""
    known = docs.where(~held_out() & F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & (F.length("text") > 0))
    # One row for each language.
    counts = known.groupBy("lang").agg(F.count("*").alias("n"))
    counts = counts.withColumn("langs", F.count("*").over(Window.partitionBy()))
    wanted = F.least(F.lit(LANGUAGE_SAMPLE), size / F.col("langs"))
    picked = F.abs(F.xxhash64("doc_id", F.lit("sample")).cast("double")) / 2.0**63
    return known.join(F.broadcast(counts), "lang").where(picked < wanted / F.col("n"))


def predict_languages(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang): held_out, lang_pred and score (0 to 1).

    ``lang_pred`` is a language of the sample, or ``und`` with score 0 if the text is null or has
    no letter, and also if there is nothing to learn from.
    """
    def triples(texts: list[str]) -> dict[str, list]:
        return {"triples": [letter_triples(t) for t in texts]}

    rows = add_columns(
        _sample(docs.select("doc_id", "text", "lang"), sample).select("lang", "text"),
        triples, {"triples": "array<double>"},
    ).orderBy("lang", "triples").toArrow()
    seen = rows["triples"].combine_chunks().flatten().to_numpy().reshape(-1, CELLS)
    some = seen.any(axis=1)
    langs = rows["lang"].filter(pa.array(some)).to_pylist()
    model = LanguageModel(seen[some], langs) if langs else None

    def predict(texts: list[str]) -> dict[str, object]:
        found = np.array([letter_triples(t) for t in texts])
        some = found.any(axis=1)
        lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if model and some.any():
            lang[some], score[some] = model.predict(found[some])
        return {"lang_pred": lang, "score": score}

    return add_columns(
        docs.select("doc_id", held_out().alias("held_out"), "text"),
        predict, {"lang_pred": "string", "score": "double"},
    )
