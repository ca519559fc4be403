"""Near-duplicates, repeated passages and benchmark items in texts made up for these tests."""

import random
import re

import numpy as np
import pytest

from tillsight.llm import words, decontamination, near_duplicates, queries, repeated_passages

SCHEMA = "doc_id bigint, text string, row string, keep int, cover int"


def prose(seed: int, words: int) -> str:
    """Made-up sentences of about nine words."""
    rng = random.Random(seed)
    said = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(words)]
    for i in range(0, words, 9):
        said[i] = said[i].capitalize()
        said[i - 1] += "."
    return " ".join(said)


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)


def edited(text: str, every: int) -> str:
    return " ".join("changed" if i % every == 0 else w for i, w in enumerate(text.split(), 1))


@pytest.fixture(scope="module")
def corpus():
    base, long = prose(1, 300), prose(2, 60_000)
    return [
        (1, base), (2, base), (3, edited(base, 100)), (4, prose(3, 300)), (5, None), (6, None),
        (7, ""), (8, ""), (9, "Two words"), (10, "two WORDS!"), (11, edited(base, 8)),
        (12, long), (13, edited(long, 500)), (14, "..."), (4, prose(4, 200)), (4, prose(4, 200)),
    ]


def test_groups_of_near_duplicates(spark, corpus):
    rows = near_duplicates.near_duplicate_groups(frame(spark, corpus)).collect()
    assert len(rows) == len(corpus)
    groups = {}
    for r in rows:
        groups.setdefault(r.group_id, []).append(r.doc_id)
    assert {tuple(sorted(g)) for k, g in groups.items() if k != 4} == {
        (1, 2, 3), (5,), (6,), (7, 8), (9, 10), (11,), (12, 13), (14,)
    }
    links = {r.doc_id: r.links for r in rows}
    assert links[3] == 1 and links[1] == 1 and links[11] == 0
    assert sum(r.keep for r in rows) == 10


def test_texts_similar_to_each_other_but_not_to_the_first_text_are_grouped(spark):
    docs = []
    for family in range(12):
        first = prose(100 + family, 300).split()
        second = [*prose(200 + family, 20).split(), *first[20:]]
        third = [*second[:50], *prose(300 + family, 20).split(), *second[70:]]
        texts = [" ".join(t) for t in (first, second, third)]
        alike = [near_duplicates.similarity(*pair, 5) for pair in zip(texts, texts[1:] + texts[:1], strict=True)]
        assert alike[0] >= 0.8 and alike[1] >= 0.8 and alike[2] < 0.8
        docs += [(3 * family + i, t) for i, t in enumerate(texts)]
    # Few short bands, so that all three nearly always meet in the first text's.
    rows = near_duplicates.near_duplicate_groups(frame(spark, docs), bands=4, band_rows=1).collect()
    assert {r.doc_id: r.group_id for r in rows} == {i: i - i % 3 for i in range(36)}


def test_two_similar_texts_are_found_among_many_of_one_template(spark):
    # Made-up texts of ten parts in one of two versions each. Any two differ in at least two parts.
    parts = [[prose(1000 + 2 * i + j, 6) for j in range(2)] for i in range(10)]
    texts = [" ".join(parts[i][n >> i & 1] for i in range(10)) for n in range(1024) if n.bit_count() % 2]
    again = f"{texts[170].rsplit(' ', 1)[0]} other"
    docs = list(enumerate([*texts, again]))
    rows = near_duplicates.near_duplicate_groups(frame(spark, docs), bands=4, band_rows=1).collect()
    assert {r.doc_id: r.group_id for r in rows if r.group_id != r.doc_id} == {len(texts): 170}


def test_any_two_texts_of_different_groups_share_a_block(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_CHARS", 5 * near_duplicates.LEAST_CHARS)
    heads = {n: 0 if n < 23 else n // 2 for n in range(60)}
    known = spark.createDataFrame(list(heads.items()), "node bigint, head bigint")
    pairs = spark.createDataFrame([(n, 0) for n in range(1, 60)], "node bigint, hub bigint")
    rows = spark.createDataFrame([(n, 9) for n in range(60)], "row bigint, chars int")
    blocks = {}
    for r in near_duplicates.blocks_apart(pairs, known, rows).collect():
        blocks.setdefault((r.left, r.right), set()).add(r.node)
    assert len(blocks) > 20 and max(map(len, blocks.values())) < 30
    for a in range(1, 60):
        for b in range(a):
            assert b == 0 or heads[a] == heads[b] or any({a, b} <= block for block in blocks.values())


def test_one_row_of_each_group_stays_with_all_columns(spark, corpus):
    docs = frame(spark, corpus)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == 10
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_signatures_agree_as_often_as_the_weighted_similarity():
    words = [f"w{i}" for i in range(400)]
    left, right = " ".join(words[:300] + words[:50]), " ".join(words[60:400])
    hashes, counts = near_duplicates.word_hashes([left, right])
    runs, doc = near_duplicates.shingles(hashes, counts, 1)
    units = near_duplicates.weight_units(runs, doc)
    ranks = near_duplicates.dart_signatures(units, doc, 2, 4000)
    assert np.isfinite(ranks).all()
    true = near_duplicates.similarity(left, right, 1)
    assert true == pytest.approx(240 / 450)
    assert (ranks[0] == ranks[1]).mean() == pytest.approx(true, abs=0.03)


def test_a_signature_does_not_depend_on_the_other_texts_of_a_batch():
    texts = [prose(i, 5 + 40 * i) for i in range(6)]
    together = near_duplicates.band_keys(texts, 5, 20, 5)
    alone = [near_duplicates.band_keys([t], 5, 20, 5)[0] for t in texts]
    assert np.array_equal(together, alone)


def test_later_copies_of_a_passage_are_removed(spark):
    passage = prose(9, 60)
    own = [prose(20 + i, 80) for i in range(4)]
    docs = [
        (3, f"{own[0]} and then {passage} {own[1]}"), (1, f"{own[2]}\n{passage}"), (2, own[3]),
        (5, None), (6, ""), (1, f"{own[2]}\n{passage}"),
    ]
    rows = repeated_passages.remove_repeated_passages(frame(spark, docs)).collect()
    assert len(rows) == len(docs)
    found = {r.doc_id: r for r in rows}
    assert found[1].text == docs[1][1] and found[1].repeated_spans > 0 and found[1].removed_chars == 0
    assert found[2].text == own[3] and found[2].repeated_spans == 0
    left = found[3].text
    assert own[0] in left and left.endswith(own[1]) and len(left) < len(docs[0][1]) - 0.7 * len(passage)
    assert found[5].text is None and found[6].text == ""
    only = repeated_passages.remove_repeated_passages(frame(spark, docs), all_rows=False)
    assert {r.doc_id for r in only.collect()} == {1, 3}


def test_the_corpus_without_repeated_passages_has_all_documents(spark, tmp_path):
    passage = prose(9, 60)
    docs = [(1, passage), (2, f"{prose(20, 40)}\n{passage}"), (3, prose(21, 80)), (4, None)]
    frame(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r.text for r in queries.repeated_passage_removal(spark, str(tmp_path)).collect()}
    assert len(found) == 4 and found[3] == docs[2][1] and len(found[2]) < len(docs[1][1])


def test_spans_cover_every_long_run_that_two_texts_share():
    shared = prose(5, 70)
    left, right = f"{prose(6, 30)} {shared} {prose(7, 30)}", f"{prose(8, 11)} {shared}"
    a, b = (set(repeated_passages.spans(t, 25, 2)[0].tolist()) for t in (left, right))
    assert len(a & b) >= 4
    assert not a & set(repeated_passages.spans(prose(10, 500), 25, 2)[0].tolist())


def test_passages_without_punctuation_hold_spans():
    plain = lambda seed, words: prose(seed, words).lower().replace(".", "")
    for seed in range(200):
        shared = plain(seed, 51)
        left, right = f"{plain(300, 40)} {shared} {plain(301, 9)}", f"{plain(302, 7)} {shared} {plain(303, 30)}"
        a, b = (set(repeated_passages.spans(t, 25, 2)[0].tolist()) for t in (left, right))
        assert a & b


def test_sentences_do_not_depend_on_where_a_long_text_is_cut():
    plain = lambda seed, words: prose(seed, words).lower().replace(".", "").replace(",", "")
    shared = plain(77, 51)
    alone = set(repeated_passages.spans(f"{plain(1, 30)} {shared} {plain(2, 30)}", 25, 2)[0].tolist())
    filler = plain(4, 30_000)
    for edge in range(0, len(shared), 23):
        before = filler[: words.PIECE_CHARS - edge - 1]
        text = f"{before} {shared} {plain(5, 40)}"
        found = repeated_passages.spans(text, 25, 2)[0].tolist()
        assert alone & set(found), edge
    whole = repeated_passages.sentences(f"{filler}. {filler}")
    places = whole[2]
    assert (np.diff(whole[1]) > 0).all() and (np.diff(places) > 0).all() and whole[1][0] == places[0] == 0


def test_a_very_common_passage_keeps_its_first_place_only(spark):
    passage = prose(9, 60)
    docs = [(i, f"{prose(100 + i, 20)}\n{passage}") for i in range(40)] + [(90, prose(5, 50)), (91, prose(5, 50))]
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(frame(spark, docs)).collect()}
    assert passage in found[0].text and found[90].removed_chars == 0
    assert all(found[i].removed_chars > 0.7 * len(passage) for i in range(1, 40)) and found[91].removed_chars > 0


def test_a_unit_after_a_number_is_one_wherever_a_long_text_is_cut():
    start = "word " * ((words.PIECE_CHARS - 3) // 5)
    for gap in range(12):
        hashes, codes, _ = decontamination.template_words([f"{start}{'x' * gap} 12 kg of apples"])
        assert codes[-4] == decontamination._NUMBER and codes[-3] == decontamination._UNIT and codes[-2] == hashes[-2]


ITEM = "Anna has 12 apples and gives 5 apples to Bert, then how many kg of apples does Anna still keep at home?"


@pytest.mark.parametrize(
    ("text", "share"),
    [
        (ITEM, 1.0),
        (re.sub("Anna", "Clara", re.sub("Bert", "David", ITEM)).replace("12", "40").replace("5", "9"), 1.0),
        # Two values of the item may become the same.
        (ITEM.replace("Bert", "Anna"), 1.0),
        (ITEM.replace("12", "4").replace("5", "4"), 1.0),
        (ITEM.replace("apples", "pears"), None),
        ("", None),
        (None, None),
    ],
)
def test_items_are_found_with_other_names_and_numbers(spark, text, share):
    around = text and f"{prose(1, 50)} {text} {prose(2, 50)}"
    items = spark.createDataFrame([(7, ITEM), (7, ITEM), (8, None), (9, "")], "item_id bigint, text string")
    docs = frame(spark, [(1, around), (1, around), (2, prose(3, 90))])
    found = decontamination.contamination(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.share) for r in found] == ([(1, 7, share)] * 2 if share else [])
    left = decontamination.drop_contaminated(docs, items)
    assert left.columns == docs.columns and left.count() == (1 if share else 3)


def test_one_changed_name_only_costs_the_windows_that_hold_it(spark):
    items = spark.createDataFrame([(7, ITEM)], "item_id bigint, text string")
    docs = frame(spark, [(1, "Clara".join(ITEM.rsplit("Anna", 1)))])
    (found,) = decontamination.contamination(docs, items).collect()
    assert found.share > 0.9


def test_items_of_few_ordinary_words_are_found_as_exact_copies(spark):
    texts = ["Compute 12 + 7 * 3 - 4", "What is photosynthesis?", "Anna 1 Bert 2 Clara 3 David 4 Emil 5"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")
    docs = [(i, f"{prose(1, 30)} {t} {prose(2, 30)}") for i, t in enumerate(texts)]
    docs += [(8, "Compute 12 + 7 * 3 - 5"), (9, "What is osmosis?")]
    found = decontamination.contamination(frame(spark, docs), items).collect()
    assert sorted((r.doc_id, r.item_id, r.share) for r in found) == [(i, i, 1.0) for i in range(3)]


def test_an_empty_benchmark_leaks_nowhere(spark):
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.contamination(frame(spark, [(1, ITEM)]), items).count() == 0
