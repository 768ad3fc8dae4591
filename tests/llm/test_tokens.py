"""Token encoding, Simple-8b files and packing against plain versions."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from prepline.llm import packing, simple8b, token_files
from prepline.llm.tokens import Encoder, encoder

FOLDER = os.environ["TOKENIZER_DIR"]
# Texts made up for the test, with odd white space, special tokens and combining marks.
TEXTS = [None, "", " ", "a", "Hello  world\n\nagain \t x ", "x\x1c!y  z  q", "it's 12,5% of\n 'em",
         "<|endoftext|> in <|endoftext|>text", "é ́ Å ﬁ", "long " * 3000, "a" * 5000, "a. b! c? " * 900]


def ids_of(name, text):
    return encoder(os.path.join(FOLDER, name)).tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_whole_text_encoding(name):
    ids, lengths = Encoder(os.path.join(FOLDER, name)).encode(TEXTS * 2)
    assert ids.tolist() == [i for t in TEXTS * 2 for i in ids_of(name, t)]
    assert lengths.tolist() == [len(ids_of(name, t)) for t in TEXTS * 2]


def test_stretches_are_cut_in_bytes():
    """Made-up text with white space and letters of more than one byte."""
    texts = ["a\xa0  b", None, "caf\xe9. 2\xd7. x\u2003 y", "", "it's,\n\nso"]
    found, counts = Encoder(os.path.join(FOLDER, "byte_bpe_50k.json")).stretches(texts)
    assert found.to_pylist() == ["a\xa0  b", "caf\xe9", ".", " 2\xd7.", " x\u2003 y", "it's", ",", "\n\nso"]
    assert counts.tolist() == [1, 0, 4, 0, 3]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        assert Encoder(os.path.join(FOLDER, name)).encode(texts)[0].tolist() == [i for t in texts for i in ids_of(name, t)]


def test_plain_words_skip_the_search_for_pieces(monkeypatch):
    """That search takes most of the time of encoding a new word."""
    encoder, searched = Encoder(os.path.join(FOLDER, "byte_bpe_50k.json")), []
    run = encoder.encode_each
    monkeypatch.setattr(encoder, "encode_each", lambda stretches: (searched.extend(stretches), run(stretches))[1])
    text = "Words \xe9t\xe9, x2 and \xd1and\xfa it's\nnew words"
    assert encoder.encode([text])[0].tolist() == ids_of("byte_bpe_50k.json", text)
    assert searched == [",", " x2", " it's", "\nnew"]


def test_a_word_that_is_a_token_of_its_own(tmp_path):
    """A tokenizer made up for the test, which knows a plain word as a special token."""
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.add_special_tokens(["stop"])
    tokenizer.save(str(tmp_path / "made_up.json"))
    text = "go on and stop there, nonstop"
    assert Encoder(str(tmp_path / "made_up.json")).encode([text])[0].tolist() == tokenizer.encode(text).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab1'!s .\n\t  \x1ćÉ<|>")), max_size=30), max_size=5))
def test_encoder_on_arbitrary_text(texts):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        ids, _ = encoder(os.path.join(FOLDER, name)).encode(texts)
        assert ids.tolist() == [i for t in texts for i in ids_of(name, t)]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60000), st.integers(0, 2**64 - 1)), max_size=200), max_size=4),
       st.integers(1, 15))
def test_simple8b_round_trip(lists, repeat):
    lists = [x * repeat for x in lists]
    lengths = np.array([len(x) for x in lists], np.int64)
    coded = simple8b.encode(np.array([v for x in lists for v in x], np.uint64), lengths)
    assert simple8b.decode(coded, lengths).tolist() == [v for x in lists for v in x]
    for values, one in zip(lists, coded, strict=True):
        assert simple8b.decode([one], np.array([len(values)])).tolist() == values


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(7, TEXTS[4]), (None, "no id"), (3, TEXTS[3]), (3, TEXTS[3]), (3, None), *((10 + i, t) for i, t in enumerate(TEXTS))]
    return rows, spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, start string, n_tokens int").repartition(3)


def test_token_files_round_trip(spark, odd_docs, tmp_path):
    rows, docs = odd_docs
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs, path, os.path.join(FOLDER, "byte_bpe_50k.json"))
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda x: -1 if x is None else x)
    start = 0
    want = sorted((r[0] or -1, ids_of("byte_bpe_50k.json", r[1]) + [2]) for r in rows)
    table = token_files.read_token_files(spark, path).orderBy("start").toArrow().combine_chunks().to_batches()[0]
    ids, lengths = token_files.ids_of(table)
    read = np.split(ids, np.cumsum(lengths)[:-1])
    assert sorted((i or -1, x.tolist()) for i, x in zip(table.column("doc_id").to_pylist(), read, strict=True)) == want
    for r in got:
        assert r.start == start
        start += r.n_tokens


def test_packing_places_every_id_once(odd_docs):
    rows, docs = odd_docs
    docs = docs.union(docs).union(docs).coalesce(2)
    got = packing.pack_documents(docs, os.path.join(FOLDER, "word_bpe_49k.json")).collect()
    texts = {}
    for doc_id, text in rows:
        texts.setdefault(doc_id, set()).add(tuple(ids_of("word_bpe_49k.json", text) + [1]))
    for r in got:
        assert any(zlib.crc32(np.array(x[r.start:r.start + r.length], "<u4").tobytes()) == r.ids_crc32
                   for x in texts[r.doc_id] if len(x) == r.doc_tokens)
    assert sum(r.length for r in got) == 3 * sum(len(ids_of("word_bpe_49k.json", t)) + 1 for _, t in rows)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append(r)
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == parts[0].sequence_tokens <= packing.CAPACITY


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 9), st.integers(0, 5)), min_size=1, max_size=9))
def test_cuts_are_optimal(steps):
    cuts = np.concatenate(([0], np.cumsum([s for s, _ in steps])))
    toll = np.array([0, *(t for _, t in steps)])
    best = {0: 0}
    for j in range(1, len(cuts)):
        open_end = j == len(cuts) - 1
        best[j] = min(best[i] + (0 if open_end else 12 - (cuts[j] - cuts[i]) + toll[j]) for i in range(j) if cuts[j] - cuts[i] <= 12)
    chain = packing.best_cuts(cuts, toll, 12)
    cost = sum(12 - (b - a) + toll[cuts.tolist().index(b)] for a, b in zip(chain[:-2], chain[1:-1], strict=True))
    assert cost == best[len(cuts) - 1]


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, os.path.join(FOLDER, "word_bpe_49k.json")).count() == 0
    token_files.write_token_files(docs, str(tmp_path / "ids"), os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0
