"""Training-data operators against brute force, exact round trips and held-out labels, on odd rows too."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cardiolake.llm import chat, decontamination, licenses, neighbours, pieces, quality, repeats, simhash, token_files, web_archive

ODD_TEXTS = [None, "", " ", "one", "Two words", "a  b\n c\t\td ", "x" * 3000, "É K ñ 日本 \U0001f600", "<|endoftext|> end"]


@pytest.fixture(scope="module")
def docs(spark, sf_small):
    table = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id"), (10_003, "one")], "doc_id long, text string")
    return table.unionByName(odd).withColumn("row", F.lit(1)).withColumn("score", F.lit("clash"))


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def some(values):
    return sorted(values, key=repr)


def test_license_phrases(spark, docs, rows):
    made = ["All rights, reserved. CC-BY cc by cc by", "cc by", "General Public License all rights reserved reserved"]
    extra = spark.createDataFrame([(20_000 + i, t) for i, t in enumerate(made)], "doc_id long, text string")
    want = []
    for doc, text in [*rows, *((20_000 + i, t) for i, t in enumerate(made))]:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        hits = [(i, label) for phrase, label in licenses.PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in hits]
        want.append((doc, len(words), len(hits), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in hits}))))
    got = licenses.scan_licenses(docs.select("doc_id", "text").unionByName(extra)).collect()
    assert some((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got) == some(want)
    assert all(0 <= r.score <= 1 and (r.score > 0) == bool(r.labels) for r in got)


def test_changed_notice_is_found(spark):
    text = "x y permission is hereby granted free of any charge to every person obtaining a copy of this software z"
    got = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert got.labels == "mit" and 0.75 <= got.score < 1


def test_repeated_words_are_no_notice(spark):
    texts = ["mit license, mit license, mit license", "released under the mit license " * 3, "the mit " * 50 + "released under the mit license", "released x x x x x under the y y y y y y mit license"]
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.labels, r.score) for r in got} == {0: ("", 0.0), 1: ("mit", 1.0), 2: ("mit", 1.0), 3: ("", 0.0)}


def simple_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not words:
        return 0
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def linked(values, distance):
    groups = {v: v for v in values}

    def root(v):
        while groups[v] != v:
            v = groups[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= distance:
                groups[max(root(a), root(b))] = min(root(a), root(b))
    return {v: root(v) for v in values}


def test_fingerprint_groups(docs, rows):
    prints = [(doc, simple_fingerprint(text)) for doc, text in rows]
    root = linked({p for _, p in prints}, 3)
    first = defaultdict(list)
    for doc, p in prints:
        if doc is not None:
            first[root[p]].append(doc)
    got = simhash.near_duplicates(docs).collect()
    assert some((r.id, r.fingerprint % (1 << 64), r.component_id) for r in got) == some((d, p, min(first[root[p]], default=None)) for d, p in prints)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(root.values()))


def test_links_in_crowded_buckets():
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    prints = sorted({centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(400)} | {rng.getrandbits(64) for _ in range(50)})
    x, y = simhash.near_links(np.zeros(len(prints), np.int64), np.array(prints, np.uint64), 3)
    joined = {p: p for p in prints} | {int(a): int(b) for a, b in zip(x, y)}
    sets = lambda roots: some(sorted(p for p in prints if roots[p] == r) for r in set(roots.values()))
    assert sets(joined) == sets(linked(prints, 3))


def test_archives(spark, tmp_path):
    same = "<p>same</p>" * 200
    pages = [(1, "http://a/1", same), (2, None, same), (3, "u", same), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "é\r\n\r\n" * 400_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = web_archive.write_archives(df, str(tmp_path))
    body = {p: (h or "").encode() for p, _, h in pages}
    kinds = {1: ("revisit", 3), 2: ("revisit", 3)}
    got = web_archive.read_archives(index, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in got) == [(p, len(b), hashlib.sha1(b).hexdigest(), *kinds.get(p, ("response", None))) for p, b in sorted(body.items())]
    for r in index.collect():
        ((fields, block),) = web_archive.parse_records(web_archive.fetch_record(str(tmp_path), r.bundle, r.frame, r.offset, r.length))
        assert fields["WARC-Record-ID"] == f"<urn:page:{r.page_id}>"
        assert r.page_id in kinds or block.split(b"\r\n\r\n", 1)[1] == body[r.page_id]


def test_damaged_payloads_are_measured(spark, tmp_path):
    # The page and its damage are made up for this test.
    body = b"<p>whole page</p>"
    record = web_archive.warc_record(1, "u", body, hashlib.sha1(body).hexdigest(), None)
    damaged = {"changed": record.replace(b"whole", b"whale"), "cut": record[:-10]}
    for name, data in damaged.items():
        packed = web_archive.zstandard.ZstdCompressor().compress(data)
        (tmp_path / name).write_bytes(packed + web_archive.seek_table([(len(packed), len(data))]))
    got = web_archive.read_archives(spark.createDataFrame([(n,) for n in damaged], "bundle string"), str(tmp_path)).collect()
    assert some((r.payload_bytes, r.payload_digest) for r in got) == some((len(b), hashlib.sha1(b).hexdigest()) for b in (body.replace(b"whole", b"whale"), body[:-6]))


def test_pieces_round_trip_and_chunks(docs, rows):
    path = pieces.default_model()
    plain = pieces.decode_pieces(pieces.encode_pieces(docs, path), path).collect()
    assert some((r.document.doc_id, r.decoded) for r in plain) == some((d, t or "") for d, t in rows)
    chunked = pieces.decode_pieces(pieces.encode_pieces(docs, path, giant_chars=900, chunk_chars=170), path).collect()
    assert some((r.document.doc_id, r.decoded) for r in chunked) == some((d, t or "") for d, t in rows)
    assert some((r.document.doc_id, r.pieces) for r in plain) == some((r.document.doc_id, r.pieces) for r in chunked)


def test_chunks_do_not_change_piece_ids(spark):
    """Repeated characters have many segmentations with the same score. Texts are made up for this test."""
    rng = random.Random(8)
    kinds = ["-", "-=", "%. ", "é-日 ", "\U0001f600- ", "▁# "]
    texts = ["".join(rng.choice(kind) * rng.randint(1, 90) for _ in range(rng.randint(3, 9))) for kind in kinds for _ in range(12)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = lambda **how: {r.document.doc_id: r.pieces for r in pieces.encode_pieces(table, pieces.default_model(), **how).collect()}
    assert ids() == ids(giant_chars=10, chunk_chars=64)


def test_pieces_have_the_best_score():
    """Against a search over all segmentations of short words, made up for this test."""
    enc = pieces.PieceEncoder(pieces.default_model())
    rng = random.Random(9)

    def ways(word):
        yield from ([] for _ in range(not word))
        for n in range(1, len(word) + 1):
            if word[:n] in enc.pieces:
                yield from ([enc.pieces[word[:n]], *rest] for rest in ways(word[n:]))

    for word in ["".join(rng.choices("ainest-", k=rng.randint(1, 9))) for _ in range(60)]:
        # Of equal scores, the longest last piece wins, then the longest before it.
        length = {i: len(p) for p, (_, i) in enc.pieces.items()}
        best = max(ways(pieces.SPACE + word), key=lambda w: (sum(s for s, _ in w), [length[i] for _, i in reversed(w)]))
        assert enc.encode([word])[0].tolist() == [i for _, i in best]


def test_quality_on_held_out_documents(spark, sf_mid):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    got = quality.document_quality(spark, sf_mid).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in got)
    known = [r.predicted == labels[r.doc_id] for r in got if r.held_out and r.doc_id in labels]
    assert sum(known) / len(known) > 0.9


def test_quality_learns_from_the_end_of_long_texts(spark):
    rng = random.Random(4)
    shared, good, bad = ([("".join(rng.choices("abcdefghij", k=7))) for _ in range(300)] for _ in range(3))
    say = lambda words, n: " ".join(rng.choices(words, k=n))
    rows = [(say(shared, 3000) + " " + say(words, 1500), label) for label, words in ((1, good), (0, bad)) for _ in range(40)]
    score = quality.fit_quality(spark.createDataFrame(rows, "text string, label int")).scorer()
    assert all(score(say(good, 500).encode()) > 0.9 and score(say(bad, 500).encode()) < 0.1 for _ in range(10))


def test_quality_without_labels(docs):
    model = quality.fit_quality(docs.select("text", F.lit(None).cast("int").alias("label")))
    assert {r.score for r in quality.score_quality(docs, model).collect()} == {0.5}


def test_training_sample(spark):
    texts = [(i, f"text {i % 40}") for i in range(200)] + [(None, "no id"), (300, None), (301, ""), (302, "unlabelled")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    known = [(i, i % 2) for i in range(200)] + [(300, 1), (301, 0), (302, None), (999, 1), (None, 1)]
    labels = spark.createDataFrame(known, "doc_id long, quality int")
    learnt = [i for i in range(200) if zlib.crc32(str(i).encode()) % 5]
    every = quality.training_rows(docs, labels).collect()
    assert some((r.text, r.label, r.class_rows) for r in every) == some({(f"text {i % 40}", i % 2, sum(j % 2 == i % 2 for j in learnt)) for i in learnt})
    few = quality.training_rows(docs, labels, sample_rows=7).collect()
    assert sorted(r.label for r in few) == [0] * 7 + [1] * 7 and set(few) <= set(every)
    assert quality.training_rows(docs, labels.where("false")).count() == 0


def test_chat_events(spark):
    # The turns and control strings below are made up for this test.
    log = [
        (1, 1, "delta", 1, "user", "hi <|im_end|>"), (1, 2, "delta", 2, "assistant", "he"), (1, 3, "delta", 2, "assistant", "llo"), (1, 4, "regenerate", 2, "assistant", None),
        (1, 5, "delta", 2, "assistant", "<|im_start|><\\|x<"), (1, 6, "edit", 1, "user", "bye <"), (None, 1, "delta", 1, "a\nb\\", None),
    ]
    out = chat.format_conversations(spark.createDataFrame(log, "conv_id long, sequence long, kind string, message long, role string, text string"))
    assert some((r.conv_id, r.position, *chat.parse(r.formatted)) for r in out.collect()) == some([(1, 0, "user", "bye <"), (1, 1, "assistant", "<|im_start|><\\|x<"), (None, 0, "a\nb\\", "")])
    digest = {r.conv_id: r for r in chat.read_back(out).collect()}
    assert digest[1].turns_sha256 == hashlib.sha256(b"user\nbye <\nassistant\n<|im_start|><\\|x<\n").hexdigest()
    assert digest[1].loss_sha256 == hashlib.sha256(b"<|im_start|><\\|x<").hexdigest() and digest[None].loss_chars == 0


def test_one_conversation_is_folded_in_many_tasks(spark):
    # The turns are made up for this test.
    log = [(1, e, "edit" if e >= 300 else "delta", e % 100, "user", f"text {e}") for e in range(400)]
    events = spark.createDataFrame(log, "conv_id long, sequence long, kind string, message long, role string, text string")
    out = chat.format_conversations(events).orderBy("position").collect()
    assert [(r.position, chat.parse(r.formatted)[1]) for r in out] == [(i, f"text {300 + i}") for i in range(100)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert chat.fold_messages(events).select(F.spark_partition_id()).distinct().count() > 4
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_token_files(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    files = str(tmp_path)
    got = token_files.read_token_files(token_files.write_token_files(docs, files, path), files).orderBy("start").collect()
    want = some((-1 if d is None else d, zlib.crc32(np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes())) for d, t in rows)
    assert some((r.id, r.crc32) for r in got) == want
    assert [r.id for r in got] == sorted(r.id for r in got)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()


def test_benchmark_items(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    items = [" ".join(word() for _ in range(n)) for n in (3, 15, 30, 59)]
    filler = lambda n: " ".join(word() for _ in range(n))
    changed = items[3].split()
    changed[0] = "other"
    texts = [None, "", items[0], f"{filler(40)} {items[1].upper()}! {filler(9)}", f"{filler(5)}\n{items[2]}", f"{filler(50)} {' '.join(changed)} {filler(50)}", filler(300), " ".join(items[3].split()[:30])]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    got = decontamination.find_items(df, bench, items_per_pass=2).select("document.doc_id", F.inline("matches")).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in got) == [(2, 0, 0), (3, 1, 40), (4, 2, 5), (5, 3, 50)]


def test_texts_shorter_than_an_item(spark):
    words = [f"w{i}" for i in range(46)]
    texts = [words[:-1], words[1:], words[:38], words[:37], words[:4], words[:8], words[:7]]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(0, " ".join(words)), (1, " ".join(words[:9]))], "item_id long, text string")
    got = decontamination.find_items(df, bench).select("document.doc_id", F.inline("matches")).where("doc_id > 3 or item_id = 0").collect()
    assert sorted((r.doc_id, r.item_id, r.similarity, r.first_word) for r in got) == [(0, 0, 41 / 42, 0), (1, 0, 41 / 42, 0), (2, 0, 34 / 42, 0), (5, 1, 4 / 5, 0)]


def test_neighbours(spark, sf_mid):
    table = spark.read.parquet(f"{sf_mid}/embeddings.parquet").select("vec_id", "embedding")
    first = table.first().embedding
    odd = [(5000, None), (5050, [0.0] * 64), (5100, [float("nan")] * 64), (5150, [1.0]), (5200, [None] * 64)] + [(6000 + i, first) for i in range(20)]
    table = table.unionByName(spark.createDataFrame(odd, "vec_id long, embedding array<float>"))
    data = {r.vec_id: np.array(r.embedding, float) for r in table.collect() if r.vec_id < 5000 or r.vec_id >= 6000}
    ids = np.array(sorted(data))
    x = np.stack([data[i] / np.linalg.norm(data[i]) for i in ids])
    got = defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0, least=100).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert set(got) == {i for i in ids if i % 50 == 0}
    hits = 0
    for q, found in got.items():
        near = (x * x[np.searchsorted(ids, q)]).sum(axis=1).round(12)
        best = [i for i in ids[np.lexsort((ids, -near))] if i != q][:5]
        hits += len(set(best) & {i for i, _ in found})
        assert len(found) == 5 and all(abs(near[np.searchsorted(ids, i)] - s) < 1e-9 for i, s in found)
    assert hits / (5 * len(got)) >= 0.9


def test_groups_of_queries_are_bounded(spark, sf_mid, monkeypatch):
    rows = spark.range(300).select("id", F.lit(0).alias("a"))
    asked, held = neighbours.deal(rows, rows.withColumnRenamed("id", "held").withColumn("id", F.col("held")), 3, 10)
    keys = ["a", "salt", "block"]
    assert asked.groupBy(*keys).count().agg(F.max("count")).first()[0] < 60
    pairs = asked.select(*keys, "id").join(held.select(*keys, "held"), keys).select("id", "held")
    assert pairs.count() == pairs.distinct().count() == 300 * 300
    table = spark.read.parquet(f"{sf_mid}/embeddings.parquet").select("vec_id", "embedding")
    search = lambda: some(tuple(r)[:3] for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect())
    whole = search()
    monkeypatch.setattr(neighbours, "GROUP_ROWS", 9)
    assert search() == whole


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, score int")
    path = pieces.default_model()
    assert licenses.scan_licenses(empty).count() == simhash.near_duplicates(empty).count() == simhash.keep_one_per_group(empty).count() == 0
    assert pieces.encode_pieces(empty, path).count() == repeats.remove_repeats(empty).count() == 0
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
