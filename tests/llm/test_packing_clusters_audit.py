"""Packing, clustering and the filter audit against plain versions over small made-up rows."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillsight.llm import clusters, filter_audit, packing

DOCUMENTS = "doc_id bigint, text string, lang string, ids string, task int, n int"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark, texts, langs=itertools.repeat("en")):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, g, "x", 7, 7) for i, (t, g) in enumerate(zip(texts, langs))], DOCUMENTS)


def odd_texts():
    rng = random.Random(8)
    signs = ["a", "the", " ", "  ", "\n", "\t", "'s", "'", "12", "é", "日本", "😀", "́", "ı", "<|endoftext|>", " ", "\x00", "_", "==", "İ", " "]
    made = ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(300)]
    return [None, "", " ", "same", "same", "a" * 30_000, " \n" * 9_000, "one more word " * 8_000, *made]


def test_packed_pieces_are_the_tokens_of_every_document(spark, vocabulary):
    texts = odd_texts()
    packed = packing.pack_documents(documents(spark, texts).repartition(5), vocabulary, 1024)
    tokenizer, pieces = Tokenizer.from_file(vocabulary), {}
    sequences = {}
    for r in packed.collect():
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length > 0
        pieces.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        parts = sorted(pieces.pop(i), key=lambda p: p[0])
        assert np.concatenate([p[1] for p in parts]).tolist() == expected
        assert [p[0] for p in parts] == np.cumsum([0, *[len(p[1]) for p in parts[:-1]]]).tolist()
        assert {p[2] for p in parts} == {len(expected)}
    assert not pieces
    assert sorted(sequences) == list(range(len(sequences)))
    filled = []
    for s in sorted(sequences):
        end = 0
        for offset, length in sorted(sequences[s]):
            assert offset == end
            end += length
        filled.append(end)
    assert set(filled[:-1]) == {1024} and 0 < filled[-1] <= 1024


def test_packing_nothing_and_unfit_vocabularies(spark, vocabulary, tmp_path):
    assert packing.pack_documents(documents(spark, []), vocabulary).collect() == []
    other = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        packing.encoder(open(other, encoding="utf-8").read())


def plain_clusters(vectors, k, rounds):
    """K-means over whole numbers, one vector after another."""
    points = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors.items()}
    order = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:k]]

    def assign():
        found = {}
        for i, p in points.items():
            distances = [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centroids]
            found[i] = (distances.index(min(distances)), min(distances))
        return found

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            own = [points[i] for i in points if found[i][0] == c]
            if own:
                centroids[c] = [sum(column) // len(own) for column in zip(*own)]
    return assign(), centroids


def test_clusters_equal_plain_ones(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(i % 5 / 9, 0.1, 64).astype(np.float32).tolist() for i in range(150)}
    vectors |= {i: vectors[3] for i in range(150, 220)}
    vectors |= {i: [float(i % 3)] * 64 for i in range(220, 240)}
    odd = [(900, None), (901, [1.0] * 63), (902, [None] + [1.0] * 63), (903, [float("nan")] * 64), (904, [float("-inf")] + [0.0] * 63)]
    rows = [(i, v, 1, 2) for i, v in [*vectors.items(), *odd]]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, cluster int, ids int").repartition(3)
    expected, centroids = plain_clusters(vectors, 12, 5)
    found = clusters.cluster_vectors(df, k=12).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected and len(found) == len(expected)
    for r in found:
        assert r.centroid == centroids[r.cluster]
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.inertia == sum(d for _, d in expected.values())


def test_few_huge_or_no_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    few = clusters.cluster_vectors(spark.createDataFrame([(1, [1e30] * 64), (2, [-1e30] * 64), (2, [-1e30] * 64)], schema))
    assert {r.distance for r in few.collect()} == {0} and few.count() == 3
    assert clusters.cluster_vectors(spark.createDataFrame([(1, None)], schema)).collect() == []


def test_subvector_dictionaries_lose_nothing_and_grow_with_repeats():
    rng = np.random.default_rng(1)
    mixed = np.hstack((rng.integers(-90, 90, (4000, 7)), rng.integers(0, 2, (4000, 9))))
    blocks = clusters.to_blocks(mixed)
    assert (np.hstack([s[c] for s, c in blocks]) == mixed).all()
    assert len(blocks) < 16 and max(s.shape[1] for s, _ in blocks) >= 4


def plain_audit(rows, labels):
    """Runs every order of the filters over every document."""
    seen, fails = {}, {}
    for i, text, _ in rows:
        seen.setdefault(text or "", i)
    for i, text, _ in rows:
        t = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", t) if w]
        failed = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in t) > 10 * len(t),
            "D": any(c in "#$%&*|" for c in t), "E": seen[t] < i,
        }
        fails[i] = {f for f, bad in failed.items() if bad}
    out = {}
    for part in {lang or "" for _, _, lang in rows}:
        ids = [i for i, _, lang in rows if (lang or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = list(ids)
            for step, f in enumerate(order, 1):
                removed = [i for i in left if f in fails[i]]
                left = [i for i in left if f not in fails[i]]
                shapley[f] += len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), sum(f in fails[i] for i in ids) - len(removed),
                    sum(fails[i] == {f} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in removed), sum(labels.get(i, (0, 0))[1] == 1 for i in removed),
                ]
        for (p, order, step), figures in out.items():
            if p == part:
                figures.append(shapley[order[step - 1]])
    return out


def test_audit_equals_running_every_order(spark):
    rng = random.Random(6)
    long = [" ".join(f"w{rng.randrange(400)}" for _ in range(rng.choice([99, 100, 130]))) for _ in range(12)]
    texts = [None, "", "", "ALL CAPS", " a\tb c ", "x" * 20_000, *long]
    texts += [t + rng.choice(["", " #", " " + "Q" * 300, " w1" * 90]) for t in long for _ in range(4)] + long[:3] * 5
    langs = [rng.choice(["en", "de", None, ""]) for _ in texts]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, len(texts), 2)}
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id bigint, quality int, toxic int")
    found = filter_audit.audit_filters(documents(spark, texts, langs).repartition(3), marks)
    expected = plain_audit([(i, t, g) for i, (t, g) in enumerate(zip(texts, langs))], labels)
    rows = found.collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in rows} == expected and len(rows) == len(expected)
    assert filter_audit.audit_filters(documents(spark, []), marks.where(F.lit(False))).collect() == []


def test_intervals_cover_each_order_that_removes_a_mask_once():
    for mask, group in itertools.groupby(filter_audit.removal_intervals(), key=lambda i: i[0]):
        covered = [number for _, _, first, after in group for number in range(first, after)]
        assert sorted(covered) == list(range(120)), mask
