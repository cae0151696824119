"""Tokenizing, language, toxicity and benchmark operators on small built texts."""

import glob
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from fieldbook.llm import bpe, decontamination, language, length_histogram, token_files, toxicity, tree_bpe

RANKS = bpe.tokenizer_file("byte_bpe_multi_50k.tiktoken")
JSON = bpe.tokenizer_file("byte_bpe_50k.json")
DOCS = "doc_id long, text string, n_tokens string"
ODD_TEXTS = [None, "", " ", "\n\n", "a", "word " * 30_000, "x" * 50_000, "don't  stop\t!", "日本語 text", "\x00 \x00."]
PIECES = ["a", "b", "'s", " ", "  ", "\n", " \n", "\t", "é", "1", "!", "...", "don't", "\xa0", "\x1c", "𝒳", "的", "<|endoftext|>"]


def random_texts(n, seed=5):
    rng = random.Random(seed)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(n)]


@pytest.fixture(scope="module")
def plain():
    ranks = {token: i for i, token in enumerate(bpe.token_bytes(RANKS)) if token}
    return tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tree_encoding_equals_encoding_the_whole_text(plain):
    encoder, tokens = bpe.rank_encoder(RANKS), bpe.token_bytes(RANKS)
    for i, text in enumerate(random_texts(3000)):
        ids = tree_bpe.encode_text(encoder, text, leaf_chars=1 + i % 7)
        assert ids.tolist() == plain.encode_ordinary(text), repr(text)
        assert tree_bpe.decode_ids(tokens, ids, leaf_tokens=2) == text.encode()


def test_json_encoder_equals_the_tokenizer():
    tokenizer = Tokenizer.from_file(JSON)
    tokenizer.encode_special_tokens = True
    for text in random_texts(3000, seed=6):
        assert bpe.json_encoder(JSON).encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_column_encoding_equals_the_tokenizer(monkeypatch):
    tokenizer = Tokenizer.from_file(JSON)
    tokenizer.encode_special_tokens = True
    texts = ODD_TEXTS + random_texts(3000, seed=7) + [None]
    for column_bytes in (1, 1000, bpe.COLUMN_BYTES):
        monkeypatch.setattr(bpe, "COLUMN_BYTES", column_bytes)
        found = list(bpe.json_encoder(JSON).encode_column(pa.array(["left out", *texts]).slice(1)))
        assert len(found) == len(texts)
        for text, ids in zip(texts, found):
            assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_column_encoding_tokenizes_repeated_words_once():
    shared, seen = bpe.json_encoder(JSON), []

    def encode_text(text):
        seen.append(text)
        return shared.encode(text).tolist()

    encoder = bpe.PartEncoder(encode_text, shared.lengths)
    texts = [f"Birds  sing, row {i % 10} sings.\n" for i in range(1000)]
    for _ in range(2):
        assert [ids.tolist() for ids in encoder.encode_column(pa.array(texts))] == [shared.encode(t).tolist() for t in texts]
    assert sum(map(len, seen)) < 100


def test_encoding_odd_rows(spark, plain):
    rows = spark.createDataFrame([(i, text, "kept out") for i, text in enumerate(ODD_TEXTS)] + [(1, "", None)], DOCS)
    found = tree_bpe.document_digests(spark, rows, RANKS).collect()
    assert len(found) == len(ODD_TEXTS) + 1
    assert {row.doc_id: row.n_tokens for row in found} == {
        i: len(plain.encode_ordinary(text or "")) for i, text in enumerate(ODD_TEXTS)
    }
    assert tree_bpe.document_digests(spark, rows.limit(0), RANKS).count() == 0


def test_token_files_round_trip(spark, scratch_dir):
    rows = [(i, text, None) for i, text in enumerate(ODD_TEXTS)] + [(None, "no id", None), (3, "again", None)]
    folder = f"file://{scratch_dir}/tokens"
    files = token_files.write_token_files(spark.createDataFrame(rows, DOCS), folder, JSON, 0, length=16, rows_per_batch=4)
    index = sorted(token_files.document_index(spark, files).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in index] == [None, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9]
    assert [row.start for row in index] == np.cumsum([0] + [row.n_tokens for row in index[:-1]]).tolist()
    encoder = bpe.json_encoder(JSON)
    for row in index:
        if row.doc_id not in (None, 3):
            ids = np.append(encoder.encode(ODD_TEXTS[row.doc_id] or ""), 0).astype("<u4")
            assert (row.n_tokens, row.ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))
    for path in glob.glob(f"{scratch_dir}/tokens/*.arrows"):
        reader = token_files.SequenceReader(path)
        parts = [reader[i] for i in range(len(reader))]
        assert all(len(tokens) == 16 for tokens, _, _ in parts)
        assert not parts[0][0].flags.owndata
        assert sum(sum(real.to_pylist()) for _, real, _ in parts) in [file.n_tokens for file in files]


def test_token_files_of_an_empty_table(spark, scratch_dir):
    files = token_files.write_token_files(spark.createDataFrame([], DOCS), f"file://{scratch_dir}/none", JSON, 0)
    assert files == [] and token_files.document_index(spark, files).count() == 0


def test_length_histogram_equals_brute_force(spark):
    rng = random.Random(2)
    lengths = [rng.choice([0, 1, 5, 1023, 1024, 1025, 9000, rng.randint(0, 5000)]) for _ in range(500)]
    rows = spark.createDataFrame([(n, "x") for n in lengths] + [(None, "x")], "n_tokens long, docs string")
    lengths.append(0)
    found = {row.n_tokens: row for row in length_histogram.length_histogram(rows).collect()}
    assert set(found) == set(lengths)
    for limit, row in found.items():
        assert row.docs == lengths.count(limit)
        assert row.docs_longer == sum(n > limit for n in lengths)
        assert row.tokens_longer == sum(n for n in lengths if n > limit)
        assert row.tokens_truncated == sum(min(n, limit) for n in lengths)
        assert row.share_within == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    assert length_histogram.length_histogram(rows.limit(0)).count() == 0


ENGLISH = "the quick brown fox jumps over a lazy dog while birds sing in old trees near water".split()
GERMAN = "der schnelle braune fuchs springt über einen faulen hund während vögel singen im wald".split()


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(words, k=12)), lang) for i in range(300) for words, lang in [(ENGLISH, "en"), (GERMAN, "de")]]
    docs = spark.createDataFrame(rows + [(None, None, None), (1, "", "en"), (2, "123", None)], "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id IS NULL OR doc_id % 2 = 0"), per_language=100)
    right = [model.predict(text)[0] == lang for i, text, lang in rows if i % 2]
    assert sum(right) / len(right) > 0.98
    assert [model.predict(text) for text in (None, "", "42 !")] == [("und", 0.0)] * 3
    assert (np.abs(model.weights) > 0).mean() < 0.2
    assert language.train(docs.limit(0)).predict("the fox") == ("und", 0.0)


def test_toxicity_of_held_out_texts(spark):
    # made-up mild insults for the test
    insults = ["dunderhead", "nincompoop", "numbskulls", "numbskullish"]
    rng = random.Random(7)
    made = [f"{a}{b}" for a in ENGLISH for b in GERMAN]
    rows = []
    for i in range(900):
        words = rng.choices(made, k=30)
        toxic = int(i % 5 == 0)
        for _ in range(3 * toxic):
            words[rng.randrange(30)] = rng.choice(insults)
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.where("doc_id % 3 <> 1").select("doc_id", "toxic"))
    held = [(model.score(text) >= toxicity.TOXIC_FROM, toxic == 1) for i, text, toxic in rows if i % 3 == 1]
    assert sum(a == b for a, b in held) / len(held) > 0.97
    assert model.score(None) == model.score("") < 0.5
    assert model.score("YOU NUMBSKULL!") > 0.5
    empty = toxicity.train(table.limit(0).select("doc_id", "text"), table.limit(0).select("doc_id", "toxic"))
    assert empty.score("anything") < 0.1


def test_label_model_learns_from_unlabelled_texts():
    rng = np.random.default_rng(5)
    toxic = rng.random(4000) < 0.2
    # made-up voters: eight that speak up on their own, then one that is often wrong, in six copies
    own = np.where(toxic[:, None], rng.random((4000, 8)) < 0.5, rng.random((4000, 8)) < 0.05)
    wrong = np.where(toxic, rng.random(4000) < 0.4, rng.random(4000) < 0.2)
    evidence = 4.0 * np.column_stack([own] + [wrong] * 6)
    given = np.where(np.arange(4000) < 60, toxic, -1)
    chance = toxicity.label_posteriors(evidence, given, 0.2)
    truth = np.where(own, np.log(0.5 / 0.05), np.log(0.5 / 0.95)).sum(axis=1)
    truth += np.where(wrong, np.log(0.4 / 0.2), np.log(0.6 / 0.8)) + np.log(0.2 / 0.8)
    best = ((truth > 0) == toxic)[60:].mean()
    assert ((chance > 0.5) == toxic)[60:].mean() > best - 0.01
    # the copies alone never outvote the rest
    assert (chance[60:][wrong[60:] & ~own[60:].any(axis=1)] < 0.2).all()


def test_benchmark_passages_with_edits_are_found(spark):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ENGLISH for b in GERMAN]
    items = [(i, " ".join(rng.choices(words, k=25))) for i in range(20)] + [(50, None), (51, "yes"), (None, "x")]
    rows = []
    for i in range(100):
        text, leaked = " ".join(rng.choices(words, k=200)), None
        if i % 4 == 0:
            leaked, passage = items[i % 20]
            for _ in range(len(passage) // 30):
                at = rng.randrange(len(passage))
                passage = passage[:at] + rng.choice(["", "q", "zz"]) + passage[at + 1 :]
            at = rng.randrange(len(text))
            text = f"{text[:at]}. {passage.upper()}! {text[at:]}"
        rows.append((i, text, leaked))
    docs = spark.createDataFrame(rows + [(200, None, None), (201, "", None)], "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(row.doc_id, row.item_id): row for row in decontamination.leaked_passages(docs, benchmark).collect()}
    assert set(found) == {(i, leaked) for i, _, leaked in rows if leaked is not None}
    assert all(0 <= row.start < row.end <= len(rows[row.doc_id][1]) for row in found.values())
    clean = decontamination.without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == 77
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == 102
    blocks = list(decontamination.benchmark_blocks(benchmark, block_chars=1000))
    assert len(blocks) > 3 and len({i for block in blocks for i in block.item_ids}) == 20


def test_excerpts_of_long_benchmark_items_are_found():
    rng = random.Random(11)
    words = [f"{a}{b}" for a in ENGLISH for b in GERMAN]
    items = [(i, "".join(rng.choices(words, k=40))) for i in range(30)]
    index = decontamination.build_index(items)
    for item_id, passage in items * 5:
        at = rng.randrange(len(passage) - 90)
        before, after = (" ".join(rng.choices(words, k=60)) for _ in range(2))
        assert decontamination.find_leaks(f"{before} {after}", index) == []
        (found,) = decontamination.find_leaks(f"{before} {passage[at : at + 90]} {after}", index)
        assert found[0] == item_id and found[3] == 0
        assert len(before) - 10 <= found[1] <= len(before) + 31 and len(before) + 60 <= found[2] <= len(before) + 101


def test_tokenizer_folder_is_a_setting(monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", "/somewhere")
    assert bpe.tokenizer_file("x") == os.path.join("/somewhere", "x")
