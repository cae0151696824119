"""Near-duplicates, archives, chat trees and the pipeline on small built tables."""

import collections
import hashlib
import io
import random

import numpy as np
import xxhash

import corpus_pipeline
import pytest
from fieldbook.llm import chat_trees, embedding_links, simhash_links, warc_archive
from fieldbook.operators import connected_components


def brute_components(ids, linked):
    """Smallest id reachable from each id over ``linked`` pairs of positions."""
    labels = list(ids)
    while True:
        before = list(labels)
        for i, j in linked:
            labels[i] = labels[j] = min(labels[i], labels[j])
        if labels == before:
            return labels


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, 501 + i) for i in range(80)] + [(7, 7), (9, 8), (8, 9), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {501 + i: 500 for i in range(80)} | {9: 8}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_slice_hashes_equal_the_library():
    rng = random.Random(1)
    for _ in range(100):
        data = rng.randbytes(rng.randint(1, 200))
        starts = np.array([rng.randrange(len(data)) for _ in range(20)])
        ends = np.array([rng.randint(a, min(len(data), a + 40)) for a in starts])
        want = [xxhash.xxh64_intdigest(data[a:b], 42) for a, b in zip(starts, ends)]
        assert simhash_links.hash_slices(data, starts, ends).tolist() == want


def test_simhash_components_equal_brute_force(spark):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(400)]
    rows = []
    for group in range(60):
        words = rng.choices(base, k=150)
        for _ in range(rng.choice([1, 1, 2, 8])):
            copy = list(words)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(150)] = "changed"
            rows.append((len(rows), " ".join(copy), "x"))
    rows += [(900, None, "x"), (901, "", "x"), (902, " \n", None), (903, "Two Words", "x"), (904, "two words", "x"), (5, rows[5][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    prints = [simhash_links.text_fingerprint(text) for _, text, _ in rows]
    near = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    want = brute_components([row[0] for row in rows], near)
    assert len(set(want)) < len(rows) - 20
    for leaf_entries in (16, 4096):
        found = simhash_links.simhash_components(docs, leaf_entries=leaf_entries).collect()
        assert sorted((r.doc_id, r.component_id) for r in found) == sorted(zip([r[0] for r in rows], want))
    assert simhash_links.simhash_components(docs.limit(0)).count() == 0


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 24))
    rows = np.concatenate([centres[rng.integers(30, size=400)] + 0.35 * rng.normal(size=(400, 24)), np.repeat(centres[:1], 40, 0)])
    rows = rows.astype(np.float32)
    table = [(i, row.tolist(), 1) for i, row in enumerate(rows)]
    table += [(900, None, 1), (901, [0.0] * 24, 1), (902, [None] + [1.0] * 23, 1), (903, [float("nan")] * 24, 1), (904, [1.0], 1), (905, [], 1)]
    unit = rows.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    want = brute_components(range(len(rows)), np.argwhere(linked))
    assert linked.sum() > 500
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<float>, n_links int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links.embedding_links(vectors, tile_rows=64).collect()}
    assert found == dict(enumerate(zip(linked.sum(axis=1), want))) | {i: (0, i) for i in range(900, 906)}
    assert embedding_links.embedding_links(vectors.limit(0)).count() == 0


def test_large_groups_of_similar_vectors(spark):
    """Near-equal vectors over several tiles, and a chain in which only neighbours are linked."""
    rng = np.random.default_rng(7)
    rows = (np.ones((5000, 16)) + 0.001 * rng.normal(size=(5000, 16))).astype(np.float32).tolist()
    angles = np.arange(12) * 0.4
    rows += [[float(np.cos(angle)), float(np.sin(angle)), *[0.0] * 14] for angle in angles]
    table = spark.createDataFrame([(i, row) for i, row in enumerate(rows)], "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links.embedding_links(table).collect()}
    assert all(found[i] == (4999, 0) for i in range(5000))
    assert [found[5000 + i] for i in range(12)] == [(1 if i in (0, 11) else 2, 5000) for i in range(12)]


def test_vectors_of_every_length_are_compared(spark):
    rows = [(i, [1.0, 0.0, i / 100]) for i in range(5)]
    rows += [(10, [1.0, 0.0]), (11, [1.0, 0.0]), (12, [2.0, 0.1]), (13, [0.0, 1.0]), (20, [1.0] * 5), (21, [1.0] * 5), (30, [3.0])]
    found = embedding_links.embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    want = {i: (4, 0) for i in range(5)} | {i: (2, 10) for i in (10, 11, 12)} | {13: (0, 13), 20: (1, 20), 21: (1, 20), 30: (0, 30)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want


def test_a_repeated_id_links_no_other_texts(spark, scratch_dir):
    words = [f"word{i}" for i in range(400)]
    text, other = " ".join(words), "nothing like the long text"
    prints = {text: simhash_links.text_fingerprint(text)}
    for at in range(400):
        near = " ".join([*words[:at], "changed", *words[at + 1 :]])
        prints[near] = simhash_links.text_fingerprint(near)
        if 0 < (prints[near] ^ prints[text]).bit_count() <= 2:
            break
    assert 0 < (prints[near] ^ prints[text]).bit_count() <= 2
    docs = spark.createDataFrame([(2, text), (3, text), (3, near), (3, other)], "doc_id long, text string")
    found = simhash_links.simhash_components(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(2, 2), (3, 2), (3, 2), (3, 3)]
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(2, text), (3, other)]
    # both texts of the group have its smallest id
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.where("doc_id = 3"), scratch_dir).collect()
    assert len(kept) == 2 and other in {r.text for r in kept}


def test_archives_round_trip(spark, scratch_dir):
    page = "<html><body>" + "text " * 40 + "</body></html>"
    rows = [(i, f"http://x/{i}", f"{page}{i % 7}" * (1 + i % 3)) for i in range(200)]
    rows += [(500, None, None), (501, "a\nb%", ""), (502, "u", "tiny"), (503, "u", "tiny"), (None, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"file://{scratch_dir}/warc"
    addresses = warc_archive.write_archives(pages, folder, archive_bytes=20_000)
    assert len(addresses) > 1
    first = {}
    for page_id, _, html in rows:
        if page_id is not None:
            first.setdefault(html if html and len(html) >= 100 else page_id, page_id)
    found = {row.page_id: row for row in warc_archive.read_archives(spark, addresses).collect()}
    assert len(found) == len(rows)
    for page_id, url, html in rows:
        row = found[page_id]
        original = first.get(html if html and len(html) >= 100 else page_id, page_id) if page_id is not None else None
        assert (row.url, row.payload_bytes) == (url, len(html or ""))
        assert row.record_type == ("response" if original == page_id else "revisit")
        assert row.refers_to == (None if original == page_id else original)
    assert warc_archive.read_archives(spark, warc_archive.write_archives(pages.limit(0), folder)).count() == 0


def test_best_branch_of_reply_trees(spark):
    rows = [
        ("a", None, "t", 0.0, "user", "question"), ("b", "a", "t", 1.0, "assistant", "good"), ("c", "a", "t", 0.5, "assistant", "fair"),
        ("d", "b", "t", None, "user", "more"), ("e", "gone", "u", 1.0, None, None),
        ("x", "y", "v", 1.0, "user", "circle"), ("y", "x", "v", 1.0, "user", "circle"), ("z", "y", "v", 1.0, "user", "below"),
    ]
    messages = spark.createDataFrame(rows, "message_id string, parent_id string, tree_id string, score double, role string, text string")
    best = {r.tree_id: r.leaf for r in chat_trees.best_branches(messages).select("tree_id", "leaf").distinct().collect()}
    assert best == {"t": "d", "u": "e"} or best == {"t": "c", "u": "e"}
    means = {"d": (0 + 1 + 0) / 3, "c": 0.25}
    assert best["t"] == max(means, key=means.get)
    everything = chat_trees.best_branches(messages, per_tree=None).groupBy("leaf").count().collect()
    assert {r.leaf: r["count"] for r in everything} == {"d": 3, "c": 2, "e": 1}


def test_best_branches_equal_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([None, *range(max(0, i - 4), i)]) if i else None, rng.choice([None, 0.0, 1.0, 2.0])) for i in range(300)]
    parents, scores = {i: parent for i, parent, _ in rows}, {i: score or 0.0 for i, _, score in rows}
    paths = {}
    for leaf in set(parents) - set(parents.values()):
        paths[leaf] = [leaf]
        while parents[paths[leaf][-1]] is not None:
            paths[leaf].append(parents[paths[leaf][-1]])
    by_tree = collections.defaultdict(list)
    for leaf, path in paths.items():
        by_tree[path[-1]].append((-sum(scores[i] for i in path) / len(path), -len(path), leaf))
    tree = {i: path[-1] for path in paths.values() for i in path}
    # columns named like those of the result must not get in its way
    messages = spark.createDataFrame(
        [(*row, tree[row[0]], "x", "y") for row in rows], "message_id long, parent_id long, score double, tree_id long, leaf string, above string"
    )
    for per_tree in (1, 2):
        want = {(leaf, i, above) for best in by_tree.values() for _, _, leaf in sorted(best)[:per_tree] for above, i in enumerate(paths[leaf])}
        found = chat_trees.best_branches(messages, per_tree).select("leaf", "message_id", "above").collect()
        assert len(found) == len(want) and {tuple(row) for row in found} == want
    assert chat_trees.best_branches(messages.limit(0)).count() == 0


def test_conversation_digests_equal_brute_force(spark):
    # made-up turns for the test, with control strings, repeats and nulls
    rows = [
        (1, 0, "user", "hi </s>"), (1, 1, "assistant", "[INST] no [/INST]"), (1, 2, "user", None), (1, 3, "assistant", "<|im_end|>\né"),
        (2, 0, "user", ""), (3, 0, "assistant", "twice"), (3, 1, "assistant", "twice"), (-1, 0, None, "no role"),
    ]
    found = {r.conv_id: r for r in chat_trees.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ).collect()}
    assert set(found) == {1, 2, 3, -1}
    for conv, row in found.items():
        turns = [(role or "", text or "") for of, _, role, text in rows if of == conv]
        said = "".join(text for role, text in turns if role == "assistant")
        lines = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (row.n_turns, row.loss_chars, row.formatted_chars) == (len(turns), len(said), len(row.formatted))
        assert row.turns_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()


def test_archives_keep_addresses_and_are_read_piece_by_piece():
    digest = hashlib.sha256(b"").hexdigest()
    urls = ["https://a.example/a%20b?c=%0A", "https://a.example/%25", "broken\r\nline %", "", None]
    html = ["", "<p>é</p>", random.Random(1).randbytes(200_000).hex()]
    records = [
        {"page_id": i, "url": urls[i % 5], "html": html[i % 3], "record_type": "response", "refers_to": None,
         "digest": digest, "payload_bytes": len(html[i % 3].encode())}
        for i in range(30)
    ]
    sink = io.BytesIO()
    warc_archive.write_archive(sink, [warc_archive.write_record(r) for r in records])
    found = list(warc_archive.read_archive(io.BytesIO(sink.getvalue())))
    assert [(warc_archive.page_url(f), body.decode()) for f, body in found] == [(r["url"], r["html"]) for r in records]
    assert [f["WARC-Target-URI"] for f, _ in found[:2]] == urls[:2]
    with pytest.raises(EOFError):
        list(warc_archive.read_archive(io.BytesIO(sink.getvalue()[:-3])))
    assert list(warc_archive.read_archive(io.BytesIO(b""))) == []


def test_formatted_turns_are_restored(spark):
    # made-up messages of control strings for the test
    pieces = ["</s>", "<s>", "[INST]", "[/INST]", "<|im_end|>\n", "<|im_start|>", "\\", "<", "[", "<\\s>", "\n", "a", "é", " "]
    rng = random.Random(9)
    rows = [(c, t, rng.choice(["user", "assistant", "a\nb", None]), "".join(rng.choices(pieces, k=8))) for c in range(60) for t in range(rng.randint(1, 5))]
    rows += [(70, 0, "assistant", None), (70, 0, "assistant", None), (None, 1, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    messages = chat_trees.conversation_messages(table)
    formatted = chat_trees.format_branches(chat_trees.best_branches(messages))
    found = formatted.select("tree_id", chat_trees.parse_turns(formatted["formatted"]).alias("turns"), "formatted", "loss_spans").collect()
    want = collections.defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (str(r[0]), r[1], r[2] or "", r[3] or "")):
        want["none" if conv is None else str(conv)].append((role or "", text or ""))
    assert {r.tree_id: [tuple(t) for t in r.turns] for r in found} == want
    for row in found:
        assert len(row.loss_spans) == sum(role == "assistant" for role, _ in want[row.tree_id])
        assert all("</s>" not in row.formatted[s.start : s.start + s["size"]] for s in row.loss_spans)
    assert chat_trees.conversation_digests(table.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark, scratch_dir):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(4, text, "en"), (2, text, "en"), (2, text, "en"), (None, text, "en"), (3, text, "en"), (3, "other text altogether", "en"), (3, "a second text under one id", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 3]
