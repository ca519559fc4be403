"""Pages, personal data, tokens, quality, languages, mixing and fingerprints.

All texts, addresses and card numbers here are made up for the tests.
"""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import (
    fingerprints,
    languages,
    mixing,
    pages,
    personal_data,
    quality,
    token_counts,
)

ODD_TEXTS = [None, "", " \n\t ", "a", "日本語 😀 é", "x" * 50_000, "word " * 30_000, "Tie tie.", "Tie tie."]


def odd_documents(spark):
    rows = [(i // 2 * 2 if i > 6 else i, t, "en", None if i % 3 else "s", "x", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        [*rows, (None, "No id here.", None, "s", "x", 1)],
        "doc_id bigint, text string, lang string, source string, size string, place int",
    )


def test_page_text_without_site_parts(spark):
    shared = "<div><div>Buy our <b>things</b></div><div>Read more stories here</div></div>"
    rows = [(i, f"http://a.example/{i}", f"<body>{shared}<p>Own text {i}<p>More {i}</body>") for i in range(12)]
    rows += [
        (20, "http://b.example/1", f"<body>{shared}<p>Own text</body>"),
        (21, "http://a.example/x", """<html><head><title>T</title><script>var a="</p>";</script></head><body>
         <nav>Menu</nav><div class="site cookie-notice">OK?</div><article><h1>A &amp; B</h1><p>One<br>two
         <p>Three <i>fo</i>ur</p><div id="comments"><p>First!</p></div><form>Mail</form></article>
         <footer>End</footer></body></html>"""),
        (22, None, None), (23, "no host", ""), (23, "no host", "just text &lt;"),
    ]
    out = pages.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    found = collections.defaultdict(list)
    for r in out.collect():
        assert r.n_chars == len(r.text)
        found[r.page_id].append(r.text)
    assert found[3] == ["Own text 3\nMore 3"]
    assert found[20] == ["Buy our things\nRead more stories here\nOwn text"]
    assert found[21] == ["A & B\nOne two\nThree four"]
    assert found[22] == [""] and sorted(found[23]) == ["", "just text <"]


def test_copies_of_a_page_are_no_template(spark):
    page = "<body><div><p>The same story</p></div></body>"
    rows = [(i, f"http://a.example/{i}", page) for i in range(30)]
    out = pages.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    assert {r.text for r in out.collect()} == {"The same story"}


def test_a_block_of_one_section_is_a_template_on_a_host_of_any_size(spark):
    block = "<div><div>Our shop in the old town</div><div>is open on every day but Sunday</div></div>"
    cell = "<table><tr><td>Yes</td></tr></table>"
    rows = [(i, f"http://a.example/{i}", f"<body>{block if i < 20 else ''}<p>Own text {i}{cell if i < 40 else ''}</body>") for i in range(400)]
    out = pages.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    found = {r.page_id: r.text for r in out.collect()}
    assert found == {i: f"Own text {i}" + ("\nYes" if i < 40 else "") for i in range(400)}


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """The four patterns applied one by one."""
    digits = lambda m: re.sub(r"\D", "", m)
    fits = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 14 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m)),
        "phone": lambda m: 10 <= len(digits(m)) <= 15,
    }
    found = [
        (m.start(), rank, m.end(), kind)
        for rank, (kind, pattern) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text) if fits[kind](m[0])
    ]
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def test_personal_spans_match_the_plain_patterns():
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choices("1234567890..@@++ -()ab%_é", k=rng.randint(1, 60)))
        found = [s[:3] for s in personal_data.personal_spans(text) if s[2] != "iban"]
        assert found == plain_spans(text), text


def test_checksums_and_context():
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")
    text = "Pay by card 4111 1111 1111 1111 or to DE89 3704 0044 0532 0130 00."
    card, iban = personal_data.personal_spans(text)
    assert (card[2], text[card[0] : card[1]]) == ("card", "4111 1111 1111 1111")
    assert (iban[2], text[iban[0] : iban[1]]) == ("iban", "DE89 3704 0044 0532 0130 00")
    alone = personal_data.personal_spans("4111 1111 1111 1111")[0]
    assert card[3] > alone[3]
    assert personal_data.redact(text) == "Pay by card [card] or to [iban]."


def test_account_numbers_end_before_what_follows():
    text = "AB12 CD DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX GB82 WEST 1234 5698 7654 32 NO93 8601 1117 947 EUR 100"
    assert personal_data.redact(text) == "AB12 CD [iban] BIC COBADEFFXXX [iban] [iban] EUR 100"
    assert personal_data.redact("DE88 3704 0044 0532 0130 00 BIC") == "DE88 3704 0044 0532 0130 00 BIC"


def test_redaction_keeps_rows_and_columns(spark):
    docs = odd_documents(spark)
    out = personal_data.redact_personal_data(docs)
    assert out.columns == docs.columns
    assert sorted(map(str, out.collect())) == sorted(map(str, docs.collect()))
    report = personal_data.personal_data_report(docs).collect()
    assert len(report) == docs.count()
    assert {r.base_sha256 for r in report} == {hashlib.sha256(b"").hexdigest()}


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = token_counts.Tokenizer.from_file(path)
    texts = [t for t in ODD_TEXTS if t] + [
        "a<|endoftext|>b <|endoftext|>", "  \n\n a  b\t\t", "don't  I'LL it's", "١٢٣ ½²",
        "\x85  \x1c\x1d a\x1fb", "नमस्ते दुनिया ก็", "\x0b\x0c\r\n x", "𐍈𝒳 Ⅷ ㊿ ᛮ",
    ]
    docs = spark.createDataFrame(list(enumerate([None, *texts])), "doc_id bigint, text string")
    found = {r.doc_id: r for r in token_counts.count_tokens(docs, path).collect()}
    assert found[0].n_tokens == found[0].n_bytes == 0
    for i, text in enumerate(texts, 1):
        expected = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes) == (expected, len(text.encode())), text[:40]
        assert found[i].over_limit == (expected > 1024)


def read(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_quality_on_held_out_labels(spark, sf001):
    labels = read(spark, sf001, "labels")
    scored = quality.score_quality(read(spark, sf001, "documents"), labels)
    known = scored.where("held_out").join(labels, "doc_id").toPandas()
    assert (known["predicted"] == known["quality"]).mean() > 0.95
    assert scored.where("score < 0 or score > 1 or score is null").count() == 0


def test_quality_of_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(0, 1), (1, 0), (None, 1), (3, None)], "doc_id bigint, quality int")
    assert quality.score_quality(docs, labels).count() == docs.count()
    scores = quality.score_quality(docs, labels.limit(0)).collect()
    assert {(r.score, r.predicted) for r in scores} == {(0.5, 0)}
    assert quality.drop_low_quality(docs, labels).columns == docs.columns


def test_isotonic_rates_never_fall():
    rates = quality.isotonic(np.array([0, 2, 1, 3, 4]), np.array([4, 4, 4, 4, 4]))
    assert rates.tolist() == [0, 0.375, 0.375, 0.75, 1]


def test_languages_of_held_out_documents(spark, sf001):
    docs = read(spark, sf001, "documents")
    found = languages.predict_languages(docs)
    known = found.where("held_out").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert (known["lang_pred"] == known["lang"]).mean() > 0.95


def test_languages_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = {r.doc_id: r for r in languages.predict_languages(docs).collect()}
    assert [found[i].lang_pred for i in range(4)] == ["und", "und", "und", "en"]
    nothing = languages.predict_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def filled(limits, weights, total):
    """Water-filling by bisection on the common level."""
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        spent = sum(min(level * w, c) for w, c in zip(weights, limits, strict=True))
        low, high = (level, high) if spent < total else (low, level)
    return [min(high * w, c) for w, c in zip(weights, limits, strict=True)]


def test_mix_reaches_its_targets(spark):
    rng = random.Random(3)
    names = ["b", "a", None, "ä", "c", "empty"]
    rows = [
        (i, s, None if s == "empty" else "w " * rng.choice([0, 1, 5, 300]))
        for i, s in enumerate(rng.choices(names, [50, 5, 20, 9, 15, 1], k=600))
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    out = mixing.mix_shares(docs).toPandas()
    assert len(out) == len(rows) and (out["taken"] <= 2 * out["size"]).all() and (out["taken"] >= 0).all()
    source = dict((i, s) for i, s, _ in rows)
    sizes = collections.Counter()
    taken, target = collections.Counter(), {}
    for r in out.itertuples():
        name = source[r.doc_id]
        sizes[name] += r.size
        taken[name] += r.taken
        target[name] = r.target
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = [(3, 1, 2)[i % 3] for i in range(len(order))]
    expected = filled([2 * sizes[s] for s in order], weights, 1.5 * sum(sizes.values()))
    assert [target[s] for s in order] == pytest.approx(expected)
    assert [taken[s] for s in order] == pytest.approx(expected, abs=0.51)
    again = mixing.mix_shares(docs.repartition(7)).toPandas()
    assert again.sort_values("doc_id")["taken"].tolist() == out.sort_values("doc_id")["taken"].tolist()
    mixed = mixing.mix_documents(docs).toPandas()
    assert mixed["mix_words"].sum() == out["taken"].sum()
    assert mixed["mix_finish"].is_monotonic_increasing


def test_mix_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert mixing.mix_shares(docs).count() == docs.count()
    assert mixing.mix_documents(docs).columns == [*docs.columns, "mix_words", "mix_finish"]
    assert mixing.mix_shares(docs.limit(0)).count() == 0


def test_fingerprints_estimate_the_weighted_similarity(spark, sf001):
    docs = read(spark, sf001, "documents")
    rows = docs.select("doc_id", "text").orderBy("doc_id").toPandas()
    # As many samples as give a standard error of 0.044.
    out = fingerprints.fingerprint_neighbours(docs, samples=128, rows=150).toPandas().sort_values("doc_id")
    texts = [t or "" for t in rows["text"]]
    after = texts[1:] + texts[:1]
    edits = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, after, strict=True)]
    assert out["n_chars"].tolist() == [len(t) for t in texts]
    assert out["edited_sha256"].tolist() == [hashlib.sha256(e.encode()).hexdigest() for e in edits]
    bag = lambda t: collections.Counter(w for w in re.split(r"[\W_]+", t.lower()) if w)
    true = [
        sum((bag(a) & bag(b)).values()) / max(1, sum((bag(a) | bag(b)).values()))
        for a, b in zip(texts, edits, strict=True)
    ]
    error = out["near_edited"].to_numpy() - true
    assert abs(error.mean()) < 0.01 and np.sqrt((error**2).mean()) < 0.045
    few = fingerprints.fingerprint_neighbours(docs).toPandas().sort_values("doc_id")["near_edited"].to_numpy()
    assert abs((few - true).mean()) < 0.015 and np.sqrt(((few - true) ** 2).mean()) < 0.089
    by_text = collections.defaultdict(set)
    for text, mark in zip(texts, out["fingerprint"], strict=True):
        by_text[text].add(mark)
    assert all(len(marks) == 1 for marks in by_text.values())


def test_fingerprints_of_odd_rows(spark):
    docs = odd_documents(spark)
    out = fingerprints.fingerprint_neighbours(docs, rows=3).toPandas()
    assert len(out) == docs.count()
    assert out["near_edited"].between(0, 1).all() and out["near_next"].between(0, 1).all()
    assert fingerprints.fingerprint_neighbours(docs.limit(0)).count() == 0


def test_words_are_counted_inside_the_row_of_their_text(spark):
    texts = ["b A, a! b; a", "", None, "?!", "one", "one", "word " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = collections.defaultdict(list)
    for r in fingerprints.with_word_counts(docs).collect():
        found[r.doc_id].append(r["count"])
    assert {i: sorted(n, key=str) for i, n in found.items()} == {
        0: [2, 3], 1: [None], 2: [None], 3: [None], 4: [1], 5: [1], 6: [30_000]
    }
    # Above the words stands the aggregate that picks the samples of each text, and no other.
    plan = fingerprints.fingerprint_neighbours(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.split("Generate ")[0].count("Aggregate [") == 1


def test_rare_letters_get_a_language_and_many_languages_share_the_sample(spark):
    letters = [chr(c) for c in range(0x20000, 0x20100)]
    rng = random.Random(2)
    text = lambda lang: " ".join("".join(rng.choices(letters[lang * 8 : lang * 8 + 8], k=5)) for _ in range(20))
    rows = [(i, text(i % 30), f"x{i % 30:02}") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in languages.predict_languages(docs).collect()}
    assert sum(found[i] == lang for i, _, lang in rows) > 0.98 * len(rows)
    assert 200 < languages._sample(docs, 300).count() < 420
