"""Vectors, pages, dialogues and packed sequences, on small rows made up for these tests."""

from __future__ import annotations

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlens.llm.packing import best_fit_decreasing, pack_sequences, packed
from basketlens.llm.page_text import page_texts
from basketlens.llm.perspectives import speaker_perspectives
from basketlens.llm.vector_duplicates import vector_duplicates


def test_vector_links_equal_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.standard_normal((6, 16))
    rows = [(k, [float(x) for x in centres[k % 6] + random.normal(0, 0.12 * (k % 4), 16)], k % 2) for k in range(120)]
    rows += [(200, rows[0][1], 0), (201, [2 * x for x in rows[0][1]], 0), (202, rows[0][1], None), (203, None, 0),
             (204, [0.0] * 16, 0), (205, [float("nan")] * 16, 0), (206, [None, 1.0], 0), (207, [], 0)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, code string")
    got = {r.vec_id: r for r in vector_duplicates(frame).collect()}
    sound = [r for r in rows if r[2] is not None and r[0] < 203]
    links, label = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    pairs = []
    for a in sound:
        for b in sound:
            x, y = np.array(a[1]), np.array(b[1])
            if a[0] < b[0] and a[2] == b[2] and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93:
                pairs.append((a[0], b[0]))
                links[a[0]] += 1
                links[b[0]] += 1
    for _ in rows:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    assert len(pairs) > 100
    assert {k: (r.n_links, r.component_id, r.kept) for k, r in got.items()} == {
        k: (links[k], label[k], label[k] == k) for k in links}
    single = frame.withColumn("embedding", frame.embedding.cast("array<float>"))
    assert {r.vec_id: r.n_links for r in vector_duplicates(single).collect()} == links


PAGE = """<html><head><title>t</title></head><body><header>Site</header><nav><ul><li>Home</li></ul></nav>
<div class="cookie-notice">We use cookies</div><div>Follow us daily</div>{body}
<div id="comments"><p>first!</p></div><footer>&copy; {n}</footer><script>var a = "<p>no</p>";</script></body></html>"""


def test_page_texts(spark):
    rows = [(k, f"https://a.example/{k}", PAGE.format(n=k, body=f"<div><h1>Title {k}</h1><p>Some <b>bold</b>\n text &amp; {k}<p>more {k}</div>"))
            for k in range(8)]
    rows += [(20, "https://b.example/", "<article><h1>One</h1><p>two<br>three</article><p>outside"), (21, None, None),
             (22, "x", ""), (23, "https://b.example/", "plain < text <p"), (24, None, "<p>open <!-- never closed")]
    got = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {k: got[k] for k in range(8)} == {k: f"Title {k}\nSome bold text & {k}\nmore {k}" for k in range(8)}
    assert got[20] == "One\ntwo three" and got[21] == got[22] == "" and got[24] == "open"
    assert got[23].startswith("plain < text")


def test_every_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi"), (1, 2, "Bo", "Hello"), (1, 2, "Bo", "Hello"), (1, 3, "Ann", None),
             (2, 0, None, "who?"), (None, 0, "Ann", "lost"), (3, 0, "system", "alone"), (1, 700, "Cy", "late"),
             *((4, k, "Ann" if k % 2 else "Bo", f"turn {k}") for k in range(700))]
    got = {(r.conv_id, r.assistant): r for r in speaker_perspectives(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {(1, "Ann"), (1, "Bo"), (1, "Cy"), (2, "unknown"), (4, "Ann"), (4, "Bo")}
    bo = got[1, "Bo"]
    assert bo.text == ("<|system|>\nBe kind.<|end|>\n<|user|>\nAnn: Hi<|end|>\n<|assistant|>\nHello<|end|>\n"
                       "<|user|>\nAnn: <|end|>\n<|user|>\nCy: late<|end|>\n")
    assert [bo.text[s.start:s.stop] for s in bo.learned] == ["Hello<|end|>\n"]
    assert len(got[1, "Ann"].learned) == 2 and len(got[4, "Ann"].learned) == len(got[4, "Bo"].learned) == 350


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=60))
def test_packing_covers_every_token_once(lengths):
    windows = best_fit_decreasing(lengths, 64)
    assert sorted(k for w in windows for k in w) == list(range(len(lengths)))
    room = []
    for item in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):  # best fit by trying every window
        fits = [r for r in room if r >= lengths[item]]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 64) - lengths[item])
    assert sorted(64 - sum(lengths[k] for k in w) for w in windows) == sorted(room)
    held = {k: [] for k in range(len(lengths))}
    for sequence in packed(lengths, 64):
        size = sum(n for _, _, n in sequence)
        assert size <= 64 and (size & (size - 1) == 0 or 64 - size < 16)
        for item, start, n in sequence:
            held[item] += range(start, start + n)
    assert all(sorted(places) == list(range(lengths[k])) for k, places in held.items())


def test_pieces_restore_the_tokens(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    rows = [(1, "Some words, don't split.  Two spaces \n\n end "), (2, None), (3, ""), (4, "long text " * 900), (1, "again"), (None, "é<|endoftext|>"),
            (5, "one <|endoftext|> two<|endoftext|><|endoftext|>\n\nthree <|endoftext |>")]
    pieces = pack_sequences(spark.createDataFrame(rows, "doc_id long, text string").repartition(1),
                            f"{folder}/byte_bpe_50k.json").collect()
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((p for p in pieces if p.doc_id == doc_id and p.doc_tokens == len(ids)), key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == np.array(ids, "<u4").tobytes()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_sequences(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json").count() == 0
    assert page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert speaker_perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    assert vector_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_near_duplicate_stage_keeps_one_row(spark):
    """Near copies and rows repeated as a whole stay once; odd rows stay."""
    from corpus_pipeline import keep_one_of_each

    words = [f"word{k}" for k in range(80)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:-1], "other"])), (1, " ".join(words)), (3, "alone"), (4, None), (5, "")]
    kept = keep_one_of_each(spark, spark.createDataFrame([(*r, "web") for r in rows], "doc_id long, text string, source string"), "")
    assert kept.columns == ["doc_id", "text", "source"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]
