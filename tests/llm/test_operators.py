"""Operators on small rows made up for the tests: odd values, ties and known answers."""

from __future__ import annotations

import os
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import queries
from farelake.llm.decontamination import benchmark_matches, drop_contaminated, within_radius
from farelake.llm.language import fit_language, identify_language
from farelake.llm.line_dedup import drop_repeated_lines
from farelake.llm.main_text import extract_main_text, main_text_model
from farelake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from farelake.llm.packing import pack_documents, token_ids, two_between
from farelake.llm.quality import fit_quality, measures, quality_model, score_quality
from farelake.llm.samples import labelled_texts
from farelake.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from farelake.llm.warc_fixity import damaged_records
from tests.sql_compare import assert_matches

WORDS = [f"word{i}" for i in range(400)]
LONG = " ".join(WORDS)
DOCS = "doc_id long, text string, score string, node int"


@pytest.fixture(scope="module")
def docs(spark):
    near = " ".join([*WORDS[:399], "other"])
    rows = [(1, LONG), (2, LONG), (2, LONG), (3, near), (4, None), (5, ""), (6, " \n\t"),
            (7, "one two"), (8, "one two"), (None, LONG), (9, "a fully different line\nshort"),
            (10, "A FULLY different line \nshort"), (11, "é" * 5000)]
    return spark.createDataFrame([(i, t, "kept", None) for i, t in rows], DOCS).cache()


def test_repeated_lines_match_sql(spark, sf001):
    assert_matches(queries.repeated_lines(spark, sf001), queries.REPEATED_LINES_SQL, sf001)


def test_line_dedup_on_odd_rows(docs):
    out = {(r.doc_id, r.text, r.n_dropped) for r in drop_repeated_lines(docs).collect()}
    assert {(1, LONG, 0), (2, "", 1), (None, LONG, 0), (4, None, 0), (10, "short", 1)} <= out
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_near_duplicates_on_odd_rows(docs):
    found = {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (8, 7), (None, None),
                     (9, 9), (10, 9), (11, 11)}
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == 8
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_duplicates_of_one_text_match_brute_force(spark):
    draw = np.random.default_rng(6)
    texts = []
    for changes in draw.integers(0, 9, 120):
        words = WORDS[:150]
        for at in draw.integers(0, 150, changes):
            words[at] = str(draw.choice(["some", "few", "new", "words"]))
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 3]) for i in range(148)} for t in texts]
    links = [[j for j, y in enumerate(sets) if 100 * len(x & y) >= 85 * len(x | y)] for x in sets]
    smallest = list(range(len(sets)))
    for _ in sets:
        smallest = [min(smallest[j] for j in near) for near in links]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(rows, 3, 85).collect()}
    assert [found[i] for i in range(len(sets))] == smallest and 1 < len(set(smallest)) < len(sets)


def test_benchmark_passages(spark, docs):
    items = spark.createDataFrame([(1, " ".join(WORDS[50:80])), (1, " ".join(WORDS[50:80])),
                                   (2, "words that no document holds at all"), (3, None), (4, "")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start, r.similarity) for r in benchmark_matches(docs, items).collect()}
    assert found == {(i, 1, 50, 1.0) for i in (1, 2, 3)}
    assert drop_contaminated(docs, items).count() == docs.count() - 4
    assert drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_changed_benchmark_passages_match_brute_force(spark):
    draw = np.random.default_rng(4)
    items = [list(draw.choice(WORDS, n)) for n in draw.integers(15, 60, 12)]
    texts = []
    for k in range(240):  # words go missing or change at the ends, others come in between
        words, cut = list(items[k % 12]), draw.integers(0, 7, 2)
        words = words[cut[0]:len(words) - cut[1]]
        if k % 3 == 0:
            words = ["new"] * cut[0] + words + ["new"] * cut[1]
        if k % 4 == 0:
            words[len(words) // 2:len(words) // 2] = ["more"] * draw.integers(0, 4)
        texts.append([*draw.choice(WORDS, draw.integers(0, 30)), *words, *draw.choice(WORDS, draw.integers(0, 30))])

    def counted(words):
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    def likeness(text, item):
        pairs = ((counted(text[s:s + len(item)]), counted(item)) for s in range(len(text) - 4))
        return max((x & y).total() / (x | y).total() for x, y in pairs)

    expected = {(d, i): likeness(text, item) for d, text in enumerate(texts) for i, item in enumerate(items)}
    expected = {pair: value for pair, value in expected.items() if value >= 0.8}
    frames = [spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], f"{key} long, text string")
              for rows, key in ((texts, "doc_id"), (items, "item_id"))]
    found = {(r.doc_id, r.item_id): r.similarity for r in benchmark_matches(*frames).collect()}
    assert found == pytest.approx(expected) and 50 < len(found) < 240


def test_a_long_text_that_repeats_an_item(spark):
    """Five million characters of one passage, made up, are searched in seconds."""
    passage = " ".join(WORDS[:40])
    rows = spark.createDataFrame([(1, f"{passage} " * (5_000_000 // len(passage)))], "doc_id long, text string")
    began = time.monotonic()
    found = benchmark_matches(rows, spark.createDataFrame([(7, passage)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.start, r.similarity) for r in found] == [(1, 7, 0, 1.0)]
    assert time.monotonic() - began < 60


def test_fingerprints_within_a_radius(spark):
    draw = np.random.default_rng(3).integers(-2**63, 2**63, 40)
    flips = [sum(1 << int(b) for b in np.random.default_rng(i).choice(63, i % 14, False)) for i in range(40)]
    prints = [(i, int(p), int(p) ^ f) for i, (p, f) in enumerate(zip(draw, flips))]
    items = spark.createDataFrame([(i, p) for i, p, _ in prints], "item long, print long")
    windows = spark.createDataFrame([(i, q) for i, _, q in prints], "window long, print long")
    expected = {(i, j) for i, _, q in prints for j, p, _ in prints if ((p ^ q) & (2**64 - 1)).bit_count() <= 11}
    assert {tuple(r) for r in within_radius(windows, items, 11).collect()} == expected


ODD_NAMES = ["_id", "_found", "_gone", "_positions", "row", "lines", "positions", "version", "a.b", "words", "window"]


def test_operators_keep_columns_of_any_name(spark):
    rows = spark.createDataFrame([(1, LONG, *ODD_NAMES), (2, LONG, *ODD_NAMES), (3, "other text", *ODD_NAMES)],
                                 ["doc_id", "text", *ODD_NAMES])
    items = spark.createDataFrame([(7, "other text of some length here")], "item_id long, text string")
    for out in (drop_near_duplicates(rows), drop_repeated_lines(rows), drop_contaminated(rows, items)):
        assert out.columns[:13] == rows.columns
        assert {tuple(r)[2:13] for r in out.collect()} == {tuple(ODD_NAMES)}


def test_exchange_of_two_pieces_for_one():
    pieces = [(n, i) for i, n in enumerate((5, 9, 14, 30, 31))]
    for least in range(1, 70):
        for most in (least, least + 3):
            sums = [a + b for a, i in pieces for b, j in pieces if i < j and least <= a + b <= most]
            found = two_between(pieces, least, most)
            assert (found is None) == (not sums) and (not found or least <= found[0][0] + found[1][0] <= most)


def test_few_sequences(spark):
    """No more sequences than one above the fewest that the tokens allow."""
    draw = np.random.default_rng(8)
    rows = [(i, " ".join(draw.choice(WORDS, n))) for i, n in enumerate(draw.integers(1, 300, 400).tolist())]
    out = pack_documents(spark.createDataFrame(rows, "doc_id long, text string")).select(
        "length", "sequence_id").toPandas()
    assert out.sequence_id.nunique() <= -(-out.length.sum() // 1024) + 1


def test_packing_is_a_round_trip(docs):
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(docs, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id").length.cumsum()
    assert (ends - rows.length == rows.offset).all() and ends.max() <= 64
    for r in docs.where("doc_id IN (1, 4, 7, 11)").collect():
        pieces = rows[rows.doc_id == r.doc_id].sort_values("piece")
        ids = np.frombuffer(b"".join(pieces.ids), "<u4").tolist()
        assert ids == [*model.encode(r.text or "", add_special_tokens=False).ids, 2]
    assert pack_documents(docs.limit(0)).count() == 0


def test_packing_encodes_like_the_vocabulary():
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    long = " \n" * 500_000
    for text in ("one<|endoftext|> two", long, f"a{long}b  c", f"{long}\t.<|endoftext|>{long}<|endoftext|>\n",
                 f"é{long}\x1c{long} 1", f"{' ' * 1000}x{long}\u3000y{' ' * 1001}z"):
        assert token_ids(ranks, text).tolist() == model.encode(text, add_special_tokens=False).ids


def test_samples_hold_different_texts(spark):
    rows = [(f"text {i}", kind) for i in range(20) for kind in ("a", "b") for _ in range(10)]
    found = labelled_texts(spark.createDataFrame(rows, "text string, kind string"), "kind", 10)
    assert {kind: len(set(texts.to_pylist())) for kind, texts in found.items()} == {"a": 10, "b": 10}


def test_samples_leave_out_no_class(spark):
    rows = spark.createDataFrame([("text", kind) for kind in "abc"], "text string, kind string")
    assert len(labelled_texts(rows, "kind", 1, sample_texts=2)) == 3
    assert labelled_texts(rows.limit(0), "kind", 1) == {}


def test_samples_are_bounded_in_bytes_but_hold_whole_texts(spark):
    rows = spark.createDataFrame([(i, f"{i} " * 5000) for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, "x") for i in range(30)], "doc_id long, kind int, text string")
    found = labelled_texts(rows, "kind", 100, labels, class_bytes=40_000)
    assert set(found) == {0, 1}
    for kind, texts in found.items():
        texts = texts.to_pylist()
        assert 2 <= len(texts) <= 5 and all(len(set(t.split())) == 1 and int(t.split()[0]) % 2 == kind
                                            and len(t.split()) == 5000 for t in texts)


def test_a_head_may_be_left_open(spark):
    pages = ["<head><title>no</title><meta charset=utf-8><p>shown</p>", "<head><style>no</style>shown",
             "<html><head><script>no</script></head><div>shown</div>"]
    rows = spark.createDataFrame([(p,) for p in pages], "html string")
    assert [r.text for r in extract_main_text(rows, None).collect()] == ["shown"] * 3


def test_classifiers_tell_clear_cases_apart(spark, docs):
    draw = np.random.default_rng(1)
    prose = [" ".join(draw.choice(WORDS, 40)) + "." for _ in range(300)]
    rude = [p + " stupid idiot" for p in prose[150:]]
    toxic = fit_toxicity(pa.array(prose[:150]), pa.array(rude))
    assert toxic.score(pa.array([prose[200] + " idiot stupid", prose[201], None])).round().tolist() == [1, 0, 0]
    assert {"score", "toxicity"} <= set(score_toxicity(docs, toxic).columns)
    assert drop_toxic(docs, toxic).count() == docs.count()
    loud = [p.upper().replace(" ", "!! ") for p in prose]
    good = fit_quality(pa.array(prose), pa.array(loud), 0.5)
    assert (good.score(pa.array([prose[0], loud[0]])) >= 0.7).tolist() == [True, False]
    assert score_quality(docs, good).where("quality_score BETWEEN 0 AND 1").count() == docs.count()
    speech = fit_language({"aa": pa.array(["abab baba ab " * 30]), "zz": pa.array(["zyzy yzz zy " * 30])}, 60)
    named = spark.createDataFrame([("baba ab",), ("zy yzz",), ("12 !",), (None,)], "text string")
    assert [r.lang_pred for r in identify_language(named, speech).collect()] == ["aa", "zz", "und", "und"]


def test_quality_is_learnt_from_every_labelled_document(spark):
    """Made-up texts, more than fit into one group of rivals."""
    draw = np.random.default_rng(2)
    good = [" ".join(draw.choice(WORDS, 12)) + "." for _ in range(2500)]
    poor = [" ".join(draw.choice(WORDS, 12)).upper() + "!!" for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(good + poor)) + [(9000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 2500)) for i in range(2540)] + [(9000, 0)], "doc_id long, quality int")
    model = quality_model(docs, labels)
    whole = fit_quality(pa.array(good), pa.array(poor), 40 / 2540)
    assert np.allclose(model.centre, measures(pa.array(good)).mean(0))
    assert np.allclose(model.weights, whole.weights, atol=1e-3) and abs(model.cut - whole.cut) < 1e-2
    assert (model.score(pa.array(poor)) < 0.7).all() and (model.score(pa.array(good)) >= 0.7).all()
    assert quality_model(docs, labels.where("quality = 1")).score(pa.array(["a"])).round(6).tolist() == [0.7]


@pytest.mark.parametrize("copies", [1, 500])
def test_main_text_is_learnt_without_marked_articles(spark, copies):
    """Made-up pages that name their parts by class only; one may have many copies."""
    def page(i, body="div class='post'"):
        text = " ".join(WORDS[(i * 7 + k) % 400] for k in range(60))
        return (f"<body><div class='menu'><a href='/'>home page</a> <a href='/a'>about us</a></div><{body}>"
                f"<p>{text}, and so on.</p><p>More {text}.</p></{body.split()[0]}>"
                "<div class='footer'>all rights <a href='/'>reserved</a></div></body>"), f"{text}, and so on. More {text}."
    rows = [page(i)[0] for i in range(60)] + [page(0)[0]] * copies
    table = spark.createDataFrame([(r,) for r in rows], "html string")
    new, text = page(77)
    asked = spark.createDataFrame([(new,)], "html string")
    assert extract_main_text(asked, main_text_model(table, 40)).first().text == text
    assert main_text_model(table.limit(0)) is None


def test_main_text_leaves_out_the_rest_of_a_page(spark, sf001):
    model = main_text_model(spark.read.parquet(f"{sf001}/pages.parquet"), 100)
    page = ("<html><head><title>x</title></head><body><nav><a href='/'>Home</a></nav><article><h1>Caf&eacute;</h1>"
            "<p>Some  long <b>text</b>, with\nenough words to read.<p>More of it, and then some.</article>"
            "<footer>&copy; nobody</footer></body></html>")
    pages = spark.createDataFrame([(page,), (None,), ("",)], "html string")
    assert [r.text for r in extract_main_text(pages, model).collect()] == [
        "Café Some long text, with enough words to read. More of it, and then some.", "", ""]


def test_fixity_audit_locates_damage(spark):
    kind = "archive string, offset long, record binary"
    rows = [(a, i * 100, f"{a}{i}".encode()) for a in "ab" for i in range(500)]
    other = [(a, o, b"bad" if (a, o) == ("a", 700) else r) for a, o, r in rows if (a, o) != ("b", 4900)]
    one, two = spark.createDataFrame(rows + rows[:3], kind), spark.createDataFrame([*other, ("c", 5, None)], kind)
    found = {(r.archive, r.offset, r.status) for r in damaged_records(one, two, 1000).collect()}
    assert found == {("a", 700, "changed"), ("b", 4900, "missing"), ("c", 5, "extra")}
    assert damaged_records(one, one, 1000).count() == 0
