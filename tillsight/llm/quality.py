"""A quality score for documents: kernel ridge regression on text statistics, then calibration.

Each text is described by a few statistics: how long it is, how its characters and words are
made, and how much it repeats itself. Random Fourier features of the standardised statistics
approximate a Gaussian kernel, so a linear fit on them can draw curved borders. Ridge regression
needs only the sums of their products; every partition of the labelled rows adds up its own and
Spark sums those, so all labelled rows take part and the driver sees one small matrix.

The sums are kept by fold. Leaving out one fold's gives a model that has not seen its rows; the
scores of those rows against their labels give the isotonic calibration that turns a raw score
into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.words import add_columns, code_points, cut, word_bounds
from tillsight.operators.materialize import materialize, work_folder

FEATURES = 256
BANDWIDTH = 5.0
RIDGE = 1e-3
FOLDS = 4
BINS = 1000
ACCEPT = 0.7
SEED = 7

STATISTICS = (
    "log_words", "upper", "digits", "marks", "symbols", "spaces", "breaks", "word_length",
    "length_spread", "capitalised", "shouted", "repeated_words", "marked_words", "distinct_words",
)
_SENTENCE_MARKS = np.array([ord(c) for c in ".,;:?'\"()-"], np.uint32)


def _class_tables() -> tuple[np.ndarray, ...]:
    chars = [chr(i) for i in range(0x3000)]
    tests = (str.isalnum, str.isupper, str.isdigit, str.isspace)
    return tuple(np.array([t(c) for c in chars], bool) for t in tests)


_LETTER, _UPPER, _DIGIT, _SPACE = _class_tables()


def _piece_sums(piece: str) -> tuple[np.ndarray, np.ndarray]:
    """Counts over one piece, and a key for each of its words."""
    points = code_points(piece)
    small = np.minimum(points, len(_LETTER) - 1)
    letter, upper, space = _LETTER[small] | (points >= len(_LETTER)), _UPPER[small], _SPACE[small]
    starts, ends = word_bounds(~space)
    if not len(starts):
        return np.zeros(13), np.zeros(0)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    keys = np.add.reduceat(np.sin(points[~space] * (place + 1.0)), first)
    capitals = np.add.reduceat(upper[~space], first, dtype=np.int64)
    odd = ~letter & ~space & ~np.isin(points, _SENTENCE_MARKS)
    shouted = (capitals > 1) & (capitals * 2 > lengths)
    sums = [
        len(starts), upper.sum(), _DIGIT[small].sum(), (~letter & ~space & ~odd).sum(), odd.sum(),
        space.sum(), (points == ord("\n")).sum(), lengths.sum(), (lengths**2.0).sum(),
        ((capitals == 1) & upper[starts]).sum(), shouted.sum(), (keys[1:] == keys[:-1]).sum(),
        odd[ends - 1].sum(),
    ]
    return np.array(sums, float), keys


def text_statistics(text: str) -> np.ndarray:
    """The statistics of one text, in the order of ``STATISTICS``; all 0 if it has no word.

    They are sums over pieces, so texts of any length take bounded memory but for the set of
    their distinct words.
    """
    sums, distinct = np.zeros(13), np.zeros(0)
    for piece in cut(text):
        more, keys = _piece_sums(piece)
        sums += more
        distinct = np.union1d(distinct, keys)
    words, length = sums[0], sums[7]
    if not words:
        return np.zeros(len(STATISTICS))
    mean = length / words
    spread = np.sqrt(max(0.0, sums[8] / words - mean * mean))
    return np.concatenate((
        [np.log1p(words)], sums[1:7] / (length + sums[5]), [mean, spread],
        sums[9:13] / words, [np.log(len(distinct) / words)],
    ))


@dataclass(frozen=True)
class QualityModel:
    """Standardises statistics, maps them to random Fourier features, scores and calibrates."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of statistics."""
        features = fourier_features((statistics - self.mean) / self.scale)
        return np.interp(features @ self.weights, self.raw, self.calibrated)


def fourier_features(standard: np.ndarray) -> np.ndarray:
    """Features whose products approximate a Gaussian kernel, and a constant."""
    draw = np.random.default_rng(SEED)
    waves = draw.normal(size=(standard.shape[1], FEATURES)) / BANDWIDTH
    shifts = draw.uniform(0, 2 * np.pi, FEATURES)
    angles = np.clip(standard, -20, 20) @ waves + shifts
    return np.column_stack((np.cos(angles) * np.sqrt(2 / FEATURES), np.ones(len(standard))))


def isotonic(hits: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The non-decreasing rates closest to ``hits / rows``, by pooling neighbours out of order."""
    pools: list[list[float]] = []
    for hit, n in zip(hits, rows, strict=True):
        pools.append([hit, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.repeat([hit / n for hit, n, _ in pools], [int(k) for _, _, k in pools])


def _statistics_of(batch: pa.RecordBatch) -> np.ndarray:
    return np.array(batch.column("statistics").to_pylist(), float).reshape(-1, len(STATISTICS))


def fit_quality(labelled: DataFrame) -> QualityModel | None:
    """Fit on all rows of (statistics, good, fold); None if there are none.

    ``good`` is 0 or 1, ``fold`` below ``FOLDS``. What reaches the driver is a matrix and a
    histogram whose sizes don't depend on the rows.
    """
    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    moments = labelled.agg(
        F.count("*"), *[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]
    ).first()
    if not moments[0]:
        return None
    mean, scale = np.array(moments[1:], float).reshape(2, -1)
    scale = np.where(scale > 1e-9, scale, 1.0)
    width = FEATURES + 1

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, width, width + 1))
        for batch in batches:
            features = fourier_features((_statistics_of(batch) - mean) / scale)
            good, fold = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("good", "fold"))
            for f in np.unique(fold):
                mine = features[fold == f]
                total[f] += mine.T @ np.column_stack((mine, good[fold == f]))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": cells, "value": total.reshape(-1)[cells]})

    summed = (
        labelled.select("statistics", "good", "fold")
        .mapInArrow(products, "cell bigint, value double")
        .groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    )
    total = np.zeros(FOLDS * width * (width + 1))
    total[summed["cell"].to_numpy(np.int64)] = summed["value"]
    total = total.reshape(FOLDS, width, width + 1)

    def solved(sums: np.ndarray) -> np.ndarray:
        ridge = RIDGE * max(1.0, sums[-1, -2]) / 100 + 1e-6
        return np.linalg.solve(sums[:, :-1] + ridge * np.eye(width), sums[:, -1])

    unseen = np.array([solved(total.sum(axis=0) - part) for part in total])

    @F.pandas_udf("int")
    def raw_bin(statistics, fold):
        rows = np.array(statistics.tolist(), float).reshape(-1, len(STATISTICS))
        raw = (fourier_features((rows - mean) / scale) * unseen[fold]).sum(axis=1)
        return type(fold)(np.clip((raw + 0.5) * BINS / 2, 0, BINS - 1).astype(np.int32))

    bins = (
        labelled.groupBy(raw_bin("statistics", "fold").alias("bin"))
        .agg(F.sum("good").alias("hits"), F.count("*").alias("n"))
        .toPandas().sort_values("bin")
    )
    # A small slope keeps the order of raw scores where the calibrated rate is flat.
    at = (bins["bin"].to_numpy(float) + 0.5) * 2 / BINS - 0.5
    rates = isotonic(bins["hits"].to_numpy(float), bins["n"].to_numpy(float))
    at, rates = np.concatenate(([-1.5], at, [2.5])), np.concatenate((rates[:1], rates, rates[-1:]))
    rates = 0.98 * rates + 0.005 * (at + 1.5)
    return QualityModel(mean, scale, solved(total.sum(axis=0)), at, rates)


def crc(column: str) -> Column:
    """CRC-32 of a value's text, by which rows are dealt to learning, testing and folds."""
    return F.crc32(F.col(column).cast("string").cast("binary"))


def held_out() -> Column:
    """True for the quarter of documents whose labels are never learned from; null ids are not."""
    return F.coalesce(crc("doc_id") % 4 == 2, F.lit(False))


def describe(docs: DataFrame) -> DataFrame:
    """``docs`` with the statistics of each text in place of the text, written once."""
    described = add_columns(
        docs,
        lambda texts: {"statistics": [text_statistics(t) for t in texts]},
        {"statistics": "array<double>"},
    )
    return materialize(described, work_folder(docs.sparkSession, "text_statistics"))


def learn_quality(described: DataFrame, labels: DataFrame) -> QualityModel | None:
    """A model from all rows of ``labels`` (doc_id, quality) that aren't held out; None without any.

    Where an id has several labels, their majority counts. ``described`` has doc_id and statistics.
    """
    votes = (
        labels.where("quality is not null and doc_id is not null").where(~held_out())
        .groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("good"))
    )
    labelled = described.select("doc_id", "statistics").join(votes, "doc_id").select(
        "statistics", "good", F.floor(crc("doc_id") / 4 % FOLDS).cast("int").alias("fold")
    )
    return fit_quality(
        materialize(labelled, work_folder(described.sparkSession, "quality_training"))
    )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, held_out, score and predicted.

    ``predicted`` is 1 from a score of ``ACCEPT`` on. A null text scores like an empty one. Without
    any label all scores are 0.5.
    """
    described = describe(docs.select("doc_id", "text"))
    model = learn_quality(described, labels)

    @F.pandas_udf("double")
    def scored(statistics):
        rows = np.array(statistics.tolist(), float).reshape(-1, len(STATISTICS))
        return type(statistics)(model.score(rows))

    score = scored("statistics") if model else F.lit(0.5)
    return described.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT).cast("int")
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score at least ``ACCEPT``, with all their columns.

    Texts are described twice, once to learn and once to filter, which costs less than shuffling or
    storing them. Without any label nothing is dropped.
    """
    model = learn_quality(describe(docs.select("doc_id", "text")), labels)
    if model is None:
        return docs

    @F.pandas_udf("double")
    def scored(text):
        rows = [text_statistics(t or "") for t in text]
        return type(text)(model.score(np.array(rows, float).reshape(-1, len(STATISTICS))))

    return docs.where(scored("text") >= ACCEPT)
