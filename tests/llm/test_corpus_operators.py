"""Each corpus operator on small made-up rows: nulls, empty and long texts,
repeated rows, ties, empty tables and columns that carry the operators' own names."""

from __future__ import annotations

import collections
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendmart.llm import (
    embedding_dedup,
    line_dedup,
    packing,
    personal_data,
    pieces,
    quality,
    token_files,
    toxicity,
    vector_search,
)
from trendmart.llm.components import component_ids
from trendmart.llm.staging import fresh_folder

SCHEMA = "doc_id long, text string, n_lines string, keeper string"
ODD = [None, "", " ", "\n", "one", "a  b\n\n c ", "é 漢字 👍 x", "long " * 30_000, "one", "x" * 50_000]


def documents(spark, texts, first=1):
    return spark.createDataFrame([(i, t, "own", None) for i, t in enumerate(texts, first)], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repeated_lines_stay_only_in_the_last_document(spark):
    line = "This line is made up and longer than forty characters."
    texts = [f"start {i}\n  {line.upper() if i % 2 else line}\t\n{line}" for i in range(5)]
    rows = line_dedup.drop_repeated_lines(documents(spark, [*texts, *ODD])).orderBy("doc_id").collect()
    assert [r.text for r in rows[:5]] == [*(f"start {i}" for i in range(4)), texts[4]]
    assert [(r.n_lines, r.n_dropped) for r in rows[:5]] == [(3, 2)] * 4 + [(3, 0)]
    assert [r.text for r in rows[5:]] == [t or "" for t in ODD]
    assert {r.keeper for r in rows} == {None} and rows[0].__fields__ == ["doc_id", "text", "n_lines", "keeper", "n_dropped"]


def test_a_very_common_line_is_spread_over_tasks(spark):
    line = "This line is made up and longer than forty characters."
    texts = [f"{line}\nthis one is also longer than forty characters, number {i}" for i in range(8000)]
    names = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        found = line_dedup.drop_repeated_lines(documents(spark, texts))
        assert sum(r.n_dropped for r in found.collect()) == len(texts) - 1
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_token_files_return_every_id_in_order(spark):
    from tokenizers import Tokenizer

    docs = documents(spark, ODD)
    path = fresh_folder(docs, "tokens")
    token_files.write_token_files(docs.orderBy(F.desc("doc_id")), vocabulary("byte_bpe_50k.json"), 2, path)
    whole, start = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), 0
    for r in token_files.read_token_files(spark, path).orderBy("doc_id").collect():
        ids = [*whole.encode(ODD[r.doc_id - 1] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens) == (start, len(ids))
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_packed_ids_can_be_read_from_any_place(width):
    ids = np.random.default_rng(1).integers(0, 1 << width, 70_001).astype(np.uint32)
    packed = token_files.pack_ids(ids, width)
    assert len(packed) == -(-len(ids) * width // 8)
    for start, count in ((0, len(ids)), (3, 5), (32_771, 35_000), (70_000, 1), (9, 0)):
        assert (token_files.unpack_ids(packed, width, start, count) == ids[start : start + count]).all()


def test_packing_places_every_id_once_without_gaps(spark):
    docs = documents(spark, [*ODD, *(f"word {i} " * (37 * i % 900) for i in range(60))])
    rows = packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), 2, size=512).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.start, r.length, r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert len(by_doc) == docs.count()
    for pieces_of in by_doc.values():
        assert [s for s, _, _ in sorted(pieces_of)] == np.cumsum([0, *(n for _, n, _ in sorted(pieces_of))])[:-1].tolist()
        assert sum(n for _, n, _ in pieces_of) == pieces_of[0][2]
    for parts in by_sequence.values():
        fill = sum(n for _, n in parts)
        assert fill <= 512 and fill & (fill - 1) == 0
        assert [o for o, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist()


def test_pieces_match_the_library_and_cover_the_text(spark):
    import sentencepiece

    model = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    encoded = pieces.encode_pieces(documents(spark, ODD), model)
    decoded = {r.doc_id: r for r in pieces.decode_pieces(encoded, model).collect()}
    for r in encoded.collect():
        text = ODD[r.doc_id - 1] or ""
        ids = library.encode(text)
        assert np.frombuffer(r.ids, np.int32).tolist() == ids and r.n_tokens == len(ids)
        assert decoded[r.doc_id].text == library.decode(ids)
        ends = np.frombuffer(r.ends, np.int32)
        assert (np.diff(ends) >= 0).all() and (not text or ends[-1] == len(text.encode()))


def test_quality_learns_from_labels_and_scores_every_row(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(["sun", "sea", "tree"], 40)) + ("" if i % 3 else " ### | $$$" * 9) for i in range(120)]
    docs = documents(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(i + 1, int(i % 3 > 0)) for i in range(90)] + [(999, 1), (91, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, labels).collect()}
    assert len(scores) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i + 1] > 0.5) == (i % 3 > 0) for i in range(90, 120))
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_toxicity_finds_misspelled_terms_and_spares_quotations(spark):
    # The insult is made up for the test.
    texts = [f"number {i} you are a blorfnak truly a blorfnak" if i % 3 == 0 else f"number {i} is a fine day" for i in range(90)]
    more = ["you are a blorfnack", 'they said "blorfnak" again and again to all of them there', *ODD]
    docs = documents(spark, [*texts, *more])
    labels = spark.createDataFrame([(i + 1, int(i % 3 == 0)) for i in range(90)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(scores) == len(texts) + len(more)
    assert all((scores[i + 1] >= 0.5) == (i % 3 == 0) for i in range(90))
    assert scores[91] > scores[92] > scores[93]
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_quotations_are_told_from_stray_marks(spark):
    # The insult is made up for the test.
    texts = [
        'a 6" pipe and you blorf',
        'a 6" pipe and "you blorf" they said',
        'never "closed here\nyou blorf and "more" of it',
        "« you blorf » and „you blorf“, (“blorf!”)",
        '"quoted" you blorf "quoted"',
        "blorf " + '"' * 99_999,
    ]
    rows = toxicity.document_finds(documents(spark, texts), {"blorf": 1.0}).orderBy("doc_id").collect()
    assert [round(r.abuse, 6) for r in rows] == [1.0, 0.1, 1.0, 0.3, 1.0, 1.0]


def test_toxicity_finds_short_misspelled_terms_but_no_ordinary_words(spark):
    # The insults and their misspellings are made up for the test.
    texts = [f"you are a blorf and a vexnaked blorf {i}" if i % 3 == 0 else f"number {i} is a fine glorf day" for i in range(90)]
    more = ["it is a blorff", "it is a bolrf", "it is a vexanked", "it is a glorf", "it is a day"]
    labels = spark.createDataFrame([(i + 1, int(i % 3 == 0)) for i in range(90)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(documents(spark, [*texts, *more]), labels).orderBy("doc_id").collect()
    assert [r.finds for r in rows[90:]] == [1, 1, 1, 0, 0]


def test_toxicity_finds_terms_with_digits_and_signs_for_letters(spark):
    # The insults and their disguises are made up for the test.
    texts = [f"you are a blorf and a vexnaked blorf {i}" if i % 3 == 0 else f"number {i} is a fine (b/orf) day" for i in range(90)]
    more = ["it is a bl0rf", "it is a 'vexn@ked'!", "it is a $lorf", "it is a blorf/day", "it is a b/orf.", "it is a" + "-" * 99_999 + "day"]
    labels = spark.createDataFrame([(i + 1, int(i % 3 == 0)) for i in range(90)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(documents(spark, [*texts, *more]), labels).orderBy("doc_id").collect()
    assert [r.finds for r in rows[90:]] == [1, 1, 1, 1, 0, 0]


def test_personal_data_carries_labels_to_repeats(spark):
    # All personal data here is made up for the test.
    known = ["call +1 (017) 555-7713 now", "mail a.b@mail.example.com.", "at 10.0.0.1 or 300.0.0.1", "4111 1111 1111 1111"]
    text = "Call +1 (017) 555-7713 now. Later it reads (017) 555-7713 alone."
    rows = personal_data.find_personal_data(documents(spark, [*known * 30, text, *ODD])).orderBy("doc_id").collect()
    found = [[(s.kind, s.start, s.end, s.pattern) for s in r.spans] for r in rows]
    assert found[:4] == [[("phone", 5, 22, True)], [("email", 5, 25, True)], [("ip", 3, 11, True)], [("card", 0, 19, True)]]
    assert found[120] == [("phone", 5, 22, True), ("phone", 43, 57, False)]
    assert not any(found[121:])
    masked = personal_data.mask_personal_data(documents(spark, [*known * 30, None]))
    assert [r.text for r in masked.orderBy("doc_id").collect()][:2] == ["call <phone> now", "mail <email>."]


def test_personal_data_is_found_where_no_pattern_matches(spark):
    # All personal data here is made up for the test.
    known = ["call +1 (017) 555-7713 now", *["mail a.b@mail.example.com."] * 6, "at 10.0.0.1", "4111 1111 1111 1111", "order 12345678"]
    texts = ["mail root@localhost today", "on 1.5.2021 and 2.5.2021", "at 300.0.0.1"]
    rows = personal_data.find_personal_data(documents(spark, [*known * 30, *texts])).orderBy("doc_id").collect()
    found = [[(s.kind, s.start, s.end, s.pattern) for s in r.spans] for r in rows]
    assert found[300:] == [[("email", 5, 19, False)], [], []]


VECTORS = [(i, v, 1) for i, v in enumerate([None, [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]])]


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 16))
    near = [(10 + i, (centres[i % 6] + 0.1 * rng.normal(size=16)).tolist(), i % 2) for i in range(80)]
    rows = [*VECTORS, *near, (200, near[0][1], 0), (201, near[0][1], 0), (202, near[0][1], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    links = collections.defaultdict(set)
    fine = [(i, np.float32(v).astype(float), l) for i, v, l in rows if i >= 10 and l is not None]
    for i, a, l in fine:
        links[i] = {j for j, b, m in fine if j != i and l == m and a @ b >= 0.93 * np.linalg.norm(a) * np.linalg.norm(b)}
    got = {r.vec_id: r for r in embedding_dedup.link_embeddings(frame).collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: len(links[i]) for i, _, _ in rows}
    assert all(got[i].component_id == got[j].component_id <= i for i in links for j in links[i])
    assert all(r.kept == (i == r.component_id) for i, r in got.items())


def test_vector_search_is_exact_with_ties(spark):
    rng = np.random.default_rng(6)
    points = rng.integers(-2, 3, (700, 4)).astype(float) + 0.5
    frame = spark.createDataFrame(
        [*VECTORS[:2], *((10 + i, p.tolist(), 0) for i, p in enumerate(points))], "vec_id long, embedding array<float>, label int"
    )
    got = vector_search.nearest_vectors(frame.drop("label"), F.col("vec_id") % 100 == 0, k=5).collect()
    want = set()
    for q in range(100, 710, 100):
        away = np.sqrt(((points - points[q - 10]) ** 2).sum(1))
        away[q - 10] = np.inf
        want |= {(q, k + 1, int(i) + 10, float(away[i])) for k, i in enumerate(np.argsort(away, kind="stable")[:5])}
    assert {tuple(r) for r in got} == want


def test_queries_meet_every_shard_block_by_block(spark, monkeypatch):
    points = np.random.default_rng(4).normal(size=(90, 4))
    frame = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(vector_search, "SHARD", 20)
    monkeypatch.setattr(vector_search, "QUERIES", 12)
    got = vector_search.nearest_vectors(frame, F.col("vec_id") % 2 == 0, k=3).collect()
    away = np.sqrt(((points[:, None] - points) ** 2).sum(2))
    np.fill_diagonal(away, np.inf)
    assert {(r.query_id, r.rank, r.vec_id) for r in got} == {
        (q, k + 1, int(i)) for q in range(0, 90, 2) for k, i in enumerate(np.argsort(away[q])[:3])
    }


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.component_id for r in component_ids(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, **{i: 100 for i in range(101, 160)}}
