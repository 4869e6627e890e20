"""Packing, token files, chat windows, embeddings and page texts on small invented rows."""

from __future__ import annotations

import random
import time
import zlib
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stationflow.llm import chat, html_text, packing, token_files, vectors
from stationflow.llm.tokens import TextEncoder, default_tokenizer_path

TEXTS = ["It's we'll 'sabc &&&'s 5½ x²", "ΑΣ ΣΑΣ", "a b\tc\x1cd  x", "<|startoftext|>hi<|endoftext|> a<|startoftext|>b",
         "", "   ", "\r\nabc\r\nDEF", "日本語 word", "x" * 5000, "é ́e", "one two three " * 900]


def test_ids_equal_those_of_whole_texts():
    encoder, whole = TextEncoder(default_tokenizer_path()), Tokenizer.from_file(default_tokenizer_path())
    for text in TEXTS:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_the_fullest_fill_is_found():
    rng = random.Random(1)
    for _ in range(40):
        available, room = {rng.randint(1, 12): rng.randint(1, 3) for _ in range(4)}, rng.randint(1, 30)
        chosen = packing.Lengths(available, 40).fullest(room)
        sums = [sum(c) for k in range(13) for c in combinations_with_replacement(sorted(available), k)
                if all(c.count(n) <= available[n] for n in available) and sum(c) <= room]
        assert all(k <= available[n] for n, k in chosen.items()) and sum(n * k for n, k in chosen.items()) == max(sums)


@pytest.mark.parametrize("pool", [150, 1 << 24])  # tokens a task packs at once
def test_packed_sequences_hold_every_document_once(spark, tmp_path, monkeypatch, pool):
    monkeypatch.setattr(packing, "POOL_TOKENS", pool)
    docs = spark.createDataFrame([*enumerate(TEXTS), (4, None), (0, TEXTS[0])], "doc_id long, text string")
    sequences = packing.write_sequences(docs.repartition(3), str(tmp_path / "s"), capacity=100)
    stored = {r["sequence_id"]: r["ids"] for r in sequences.collect()}
    rows = sorted(packing.sequence_pieces(sequences).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    ends: dict[int, int] = {}
    for r in rows:
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
        assert zlib.crc32(stored[r["sequence_id"]][4 * r["offset"]:4 * ends[r["sequence_id"]]]) == r["ids_crc32"]
    assert {k: 4 * n for k, n in ends.items()} == {k: len(ids) for k, ids in stored.items()}
    assert max(ends.values()) <= 100 and len(ends) == -(-sum(ends.values()) // 100)
    encoder = TextEncoder(default_tokenizer_path())
    documents: dict[int, bytes] = {}
    for r in sorted(rows, key=lambda r: r["start"]):
        if r["doc_id"] not in (0, 4):
            documents[r["doc_id"]] = documents.get(r["doc_id"], b"") + stored[r["sequence_id"]][4 * r["offset"]:4 * (r["offset"] + r["length"])]
    assert documents == {i: encoder.encode(t) + bytes(4) for i, t in enumerate(TEXTS) if i not in (0, 4)}
    assert sum(r["length"] for r in rows if r["doc_id"] == 0) == 2 * (len(encoder.encode(TEXTS[0])) // 4 + 1)
    assert packing.write_sequences(docs.limit(0), str(tmp_path / "none"), capacity=100).count() == 0


def test_last_pipeline_stage_stores_the_sequences(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (4, None), (0, TEXTS[0])], "doc_id long, text string")
    places = corpus_pipeline.packed(spark, docs, "").collect()
    stored = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in spark.read.parquet(places[0]["sequences"]).collect()}
    assert len(places) >= len(TEXTS) + 2 and sum(map(len, stored.values())) == sum(r["length"] for r in places)
    whole = Tokenizer.from_file(default_tokenizer_path())
    for r in places:
        ids = stored[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
        text = TEXTS[r["doc_id"]] if r["start"] or r["length"] > 1 else ""
        expected = [*whole.encode(text, add_special_tokens=False).ids, packing.SEPARATOR_ID][r["start"]:r["start"] + r["length"]]
        assert ids.tolist() == expected and zlib.crc32(ids.tobytes()) == r["ids_crc32"]


def test_token_files_give_single_documents(spark, tmp_path):
    docs = spark.createDataFrame([*((i, t) for i, t in enumerate(TEXTS)), (3, "again"), (None, "no id"), (99, None)], "doc_id long, text string")
    files = token_files.write_token_files(docs.repartition(3), str(tmp_path / "tokens"))
    rows = sorted(token_files.stored_documents(files).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 0, 1, 2, 3, 3, *range(4, len(TEXTS)), 99]
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1].tolist()
    path = str(tmp_path / "one.tokens")
    token_files.write_token_file(path, [(1, b"abcd"), (2, b"efghijkl"), (None, b"")])
    assert list(token_files.read_token_file(path, {2})) == [(2, b"efghijkl")] and len(list(token_files.read_token_file(path))) == 3
    damaged = bytearray((tmp_path / "one.tokens").read_bytes())
    damaged[-20] ^= 1
    (tmp_path / "bad.tokens").write_bytes(damaged)
    with pytest.raises(ValueError):
        list(token_files.read_token_file(str(tmp_path / "bad.tokens")))
    assert token_files.stored_documents(token_files.write_token_files(docs.limit(0), str(tmp_path / "none"))).count() == 0


def test_chat_windows_learn_each_answer_once(spark):
    # Invented turns, some holding the template's own marks.
    odd = ["<|end|>", "\\<|text|>", "a<", "\\", "<\\|turn|>", "", None]
    turns = [(1, 0, "system", "be brief")] + [(1, k + 1, ("user", "assistant")[k % 2], odd[k % 7] if k % 5 else "long " * 60) for k in range(40)]
    turns += [(2, 0, "assistant", "x" * 3000), (2, 0, "assistant", "x" * 3000), (3, None, None, None)]
    windows = chat.chat_windows(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"), budget=300, history=60)
    read = windows.select("conv_id", "window", "n_repeated", F.size("loss").alias("n_learned"), chat.parsed_turns(F.col("formatted")).alias("t")).orderBy("conv_id", "window").collect()
    for conv in (1, 2, 3):
        mine = [r for r in read if r["conv_id"] == conv]
        got = [(t["role"], t["text"]) for r in mine for t in r["t"][r["n_repeated"]:]]
        assert got == [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert sum(r["n_learned"] for r in mine) == sum(role == "assistant" for role, _ in got)
    first = [r for r in read if r["conv_id"] == 1]
    assert len(first) > 2 and all(r["t"][0]["text"] == "be brief" for r in first)
    assert all(sum(-(-len(t["text"]) // 4) + 4 for t in r["t"]) <= 300 for r in first)


def test_chat_windows_hold_their_budget(spark):
    # Invented turns: equal ones, and text of which a tokenizer makes several tokens a character.
    turns = [(1, 0, "user", "equal " * 15)] * 7 + [(2, k, "assistant", "日本語" * (k % 5)) for k in range(30)]
    windows = chat.chat_windows(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"), budget=400, history=100).collect()
    whole = Tokenizer.from_file(default_tokenizer_path())
    assert all(len(whole.encode(r["formatted"], add_special_tokens=False).ids) <= len(r["formatted"].encode()) <= 400 for r in windows)
    assert sum(r["conv_id"] == 1 for r in windows) > 1


@pytest.mark.parametrize("page", ["<div>x", "<b>", "<a '\" ", "<article class=ad>x", "<p", "</i><i>x"])
def test_broken_pages_take_time_in_proportion(page):
    def seconds(n: int) -> float:
        started = time.process_time()
        html_text.page_blocks(page * n + "<hr>" * n)
        return time.process_time() - started

    seconds(1000)
    assert seconds(100_000) < 40 * seconds(10_000) + 1


@pytest.mark.parametrize("block_rows", [7, 2048])
def test_embedding_links_match_all_pairs(spark, block_rows):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(12, 8))
    rows = [(i, (base[i % 12] + rng.normal(size=8) * 0.12).tolist(), i % 2) for i in range(90)]
    rows += [(100, rows[5][1], 1), (101, rows[5][1], 1), (102, None, 1), (103, [0.0] * 8, 1), (104, [float("nan")] * 8, 0), (105, rows[5][1], None)]
    found = vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block_rows=block_rows)
    good = [r for r in rows if r[0] < 102]
    x = np.array([r[1] for r in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in good])
    hits = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    roots = np.array([r[0] for r in good])
    for _ in good:
        roots = np.array([roots[h].min() for h in hits])
    expected = {(r[0], int(h.sum()) - 1, int(root)) for r, h, root in zip(good, hits, roots)} | {(i, 0, i) for i in range(102, 106)}
    assert {tuple(r) for r in found.collect()} == expected


def test_page_texts(spark):
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><article><h1>Head &amp; more</h1><p>one<br>two <b>x</b><p>three"
            "<div class='comments'>no</div></article><footer>f</footer>")
    news = [f"<div>Read our paper</div><div>story {i}</div><p>body {i}</p>" for i in range(4)]
    rows = [(1, "http://a/1", page), (2, "http://a/2", page), (3, "x", None), (4, None, ""), (5, "http://c/1", "<p>1 < 2 &lt; 3<!-- no")]
    rows += [(10 + i, f"http://b/{i}", h) for i, h in enumerate(news)]
    found = {r["page_id"]: r["text"] for r in html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == found[2] == "Head & more\n\none two x\n\nthree"
    assert found[3] == found[4] == "" and found[5] == "1 < 2 < 3"
    assert found[10] == "story 0\n\nbody 0"


def test_template_texts_within_articles_are_left_out(spark):
    rows = [(i, f"http://a/{i}", f"<main><h1>head {i}</h1><p>story {i}</p><div>Tell your friends</div></main>") for i in range(4)]
    rows += [(10 + i, f"http://b/{i}", f"<p>{i}</p><article><h1>copied</h1><p>story</p></article>") for i in range(4)]
    found = {r["page_id"]: r["text"] for r in html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"head {i}\n\nstory {i}" for i in range(4)} | {10 + i: "copied\n\nstory" for i in range(4)}


def test_layout_names_do_not_hide_the_article():
    def kept(page: str) -> list[str]:
        return [text for _, text, _, aside in html_text.page_blocks(page) if not aside]

    article = "<article><div class='entry-header'><h1>Head</h1></div><p>story</p><div class='share'>share</div></article>"
    for around in ("<body class='{}'>", "<html class='{}'><body>", "<div class='page {}'>", "<div id='{}'><main>"):
        for name in ("has-sidebar", "no-sidebar"):
            assert kept(around.format(name) + article) == ["Head", "story"]
    others = "<div class='comments'><article>comment</article></div><div class='sidebar'><article>teaser</article></div>"
    assert kept(f"<body class='has-sidebar'>{article}{others}") == ["Head", "story"]
    assert kept("<p>story</p><div class='comments'><article class='comment'>no</article></div>") == ["story"]
