"""The corpus operators against brute force, on small made-up rows."""

import gzip
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ticketlens.llm import chat, licenses, mixing, ngram_join, personal_data, pieces, quality, repeats, vectors, warc
from ticketlens.sources.sinks import output_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, odd ones."""
    random = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [" ".join(random.choice(vocabulary, 120)) for _ in range(12)]
    near = [b.replace(b.split()[60], "Changed", 1) for b in base[:6]]
    passage = " ".join(random.choice(vocabulary, 45))
    shared = [f"{' '.join(random.choice(vocabulary, 30))}\n{passage} end{i}" for i in range(8)]
    odd = ["a # b\n<c>\na # b\n\na # b ", None, "", " \n\t", "one", "one two three", "a b " * 40, base[0], base[0].upper(), "é ▁ 漢 \x00 𓀀  x"]
    return dict(enumerate(base + near + shared + odd))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "s%d" % (i % 3) if i % 5 else None, i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, common long").repartition(3)


def test_repeated_windows_are_removed(docs, texts):
    seen, expected = set(), {}
    for i, text in texts.items():
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert {r[0]: tuple(r)[1:] for r in repeats.remove_repeats(docs).collect()} == expected


@pytest.mark.parametrize("ngram,threshold,tile", [(4, 85, 1000), (5, 80, 2)])
def test_ngram_links_match_all_pairs(docs, texts, ngram, threshold, tile, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE", tile)
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + ngram]) for k in range(max(len(words) - ngram + 1, 1))} if words else set()
    links = Counter()
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            links[a] += a != b and both > 0 and 100 * both >= threshold * len(sets[a] | sets[b])
    got = {r.doc_id: r for r in ngram_join.join_by_ngrams(docs, ngram=ngram, threshold=threshold).collect()}
    assert {i: (r.n_shingles, r.n_links) for i, r in got.items()} == {i: (len(sets[i]), links[i]) for i in sets}
    assert all(got[i].component_id < i for i in range(12, 18))


def test_pipeline_drops_copies_with_a_similarity_of_80_per_cent(spark):
    words = [f"w{i}" for i in range(60)]
    # 51 of 61 5-grams are shared.
    rows = [(1, " ".join(words)), (2, " ".join(words[:55] + ["a", "b", "c", "d", "e"])), (3, " ".join(words[:40]))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_quality_measures(docs, texts):
    for r in quality.judge_documents(docs).collect():
        text = texts[r.doc.doc_id] or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + i for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for i in range(8)}
        measures = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) == (not r.kept)


def test_lines_of_many_documents_are_removed_on_large_hosts(spark):
    own = lambda i: " ".join(f"d{i}w{k}x".translate(str.maketrans("0123456789", "abcdefghij")) for k in range(25))
    rows = [(i, own(i) + "\nHome News Contact" * (i < 25), "host") for i in range(400)]
    kept = quality.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(kept) == 400 and sum("Home News Contact" in r.text for r in kept) == 1


def test_one_of_many_near_copies_is_kept(spark):
    body = "\n".join(" ".join(f"{a}{b}" for b in "abcdefgh") for a in "klmnopq")
    rows = [(i, f"{body}\nNumber {i}", "host") for i in range(40)]
    # These fail the base rules, as they repeat the body.
    rows += [(40 + i, f"{body}\n{body}\nAgain {i}", "host") for i in range(2)]
    judged = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept")
    assert [r.rest.startswith(body) for r in judged.collect()] == [True]


def test_pieces_are_lossless_and_reproducible(docs, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    read = lambda df: {r[0]: r[1] for r in df.select("doc.doc_id", df.columns[-1]).collect()}
    encoded = pieces.encode(docs, model)
    assert read(pieces.decode(encoded, model)) == texts
    assert read(encoded) == read(pieces.encode(docs.repartition(7), model))


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sizes(docs).collect()
    taken = Counter()
    for r in rows:
        assert r.copies * r.size + r.part <= 3 * r.size
        taken[r.source_size, r.target] += r.copies * r.size + r.part
    assert all(abs(target - n) <= 1 for (_, target), n in taken.items())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(mixing.count_words("text").alias("n")).groupBy().sum("n").first()[0] == sum(taken.values())


# Made-up addresses and numbers.
@pytest.mark.parametrize(
    "text,found",
    [
        ("to a.b@example.com.", ["a.b@example.com"]),
        ("jo [at] example [dot] org!", ["jo [at] example [dot] org"]),
        ("jo at example dot org", ["jo at example dot org"]),
        ("look at that dot there", []),
        ("anna at example dot ch", ["anna at example dot ch"]),
        ("jo (dot) smith@example.com", ["smith@example.com", "jo (dot) smith@example.com"]),
        ("10.0.0.256 and 10.0.0.25", ["10.0.0.25"]),
        ("ｊｏ＠example.com", ["ｊｏ＠example.com"]),
        ("plus one five five five one two three four five six seven", ["plus one five five five one two three four five six seven"]),
    ],
)
def test_personal_data_spans(text, found):
    assert [text[a:b] for _, a, b in sum(personal_data.find_all(text), [])] == found


def test_masks_cover_partly_disguised_addresses():
    # A made-up address.
    text = "to jo (dot) smith@example.com!"
    plain, disguised = personal_data.find_all(text)
    assert personal_data.mask(text, [(*s, True) for s in plain] + [(*s, False) for s in disguised]) == "to <EMAIL>!"


def test_license_texts_and_headers_are_found(spark):
    stored_text = lambda name: (licenses.package_files("ticketlens.llm") / "license_texts" / f"{name}.txt").read_text()
    wrapped = lambda text, mark: "\n".join(f"{mark} {' '.join(text.split()[k : k + 7])}" for k in range(0, len(text.split()), 7))
    # Made-up holders of rights.
    notice = "Copyright (c) 2020, Jo Example and Example Works\nAll rights reserved.\n\n"
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0"]
    rows = [(f"{n}/LICENSE", notice + stored_text(n), n) for n in names] + [(f"{n}/src/a.py", "x = 1", n) for n in names]
    rows += [(f"h/{n}.py", f"{wrapped(t, '#')}\n\nimport os\n", n) for n, t in licenses.HEADERS.items()]
    rows += [(f"h/{n}.c", f"/*\n{wrapped(t, ' *')}\n */\nint x;\n", n) for n, t in licenses.HEADERS.items()]
    rows += [("own/LICENSE", notice, "proprietary"), ("none/a.py", "# Reads the files of a folder.\nx = 1", None)]
    for given in ["LICENSE-MIT", "COPYING.LESSER", "licence.rst", "LICENSE-APACHE-2.0.txt"]:
        rows += [(f"names/{given}/{given}", stored_text("MIT"), "MIT"), (f"names/{given}/a.py", "x = 1", "MIT")]
    rows += [("code/license-checker.js", stored_text("ISC"), None), ("code/license.py", "x = 1", None)]
    got = licenses.file_licenses(spark.createDataFrame([r[:2] for r in rows], "path string, text string")).collect()
    assert {r.path: r.license for r in got} == {path: name for path, _, name in rows}


def test_archives_survive_damage(spark):
    pages = spark.createDataFrame([(1, "u", "same"), (2, None, "same"), (3, "v", None), (4, "w", "x" * 9)], "page_id long, url string, html string")
    path = warc.write_archives(pages, output_path(spark, "test-archives"))
    kinds = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(spark, path).collect()}
    assert kinds["urn:page:1"] == ("revisit", "urn:page:2", 4) and kinds["urn:page:3"][2] == 0 and len(kinds) == 4
    make = lambda i: warc.make_record(f"urn:page:{i}", None, b"text %d" % i, None, "2024-01-01T00:00:00Z")
    # Deliberately damaged: the second record loses some bytes.
    first, second, third = make(1), make(2), make(3)
    damaged = first + second[:40] + second[60:] + third
    found = list(warc.salvage(damaged))
    assert [wrong is None for _, _, wrong, _, _ in found].count(True) >= 2
    assert sum(length for _, length, _, _, _ in found) == len(damaged)


def test_long_conversations_and_clashing_names(spark):
    # Made-up turns of 20 MB in all, with quotes and control strings.
    said = spark.range(2).selectExpr(
        "1L AS conv_id", "id AS turn", "if(id = 0, 'user', 'assistant') AS role", "repeat('say \"it\": <|im_end|> ', 450000 + cast(id AS int)) AS text"
    )
    turns = chat.gather_turns(said)
    record = F.to_json(F.struct(F.transform("turns", lambda t: F.struct(t["role"], t["text"].alias("content"))).alias("messages")))
    rows = turns.select("conv_id", record.alias("record"), F.lit(1).alias("formatted"), F.lit(2).alias("loss"), F.lit(3).alias("turns"))
    got = chat.formatted_digests(chat.format_records(rows)).first()
    text = 'say "it": <|im_end|> ' * 450_001
    assert (got.layout, got.n_turns, got.loss_sha256) == ("messages", 2, hashlib.sha256(text.encode()).hexdigest())


def test_vector_links_match_all_pairs(spark):
    random = np.random.default_rng(1)
    centres = random.standard_normal((20, 32))
    points = np.concatenate([centres + random.normal(0, s, centres.shape) for s in (0, 0.05, 0.1, 0.2)])
    rows = [(i, p.tolist(), i % 2) for i, p in enumerate(points)] + [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1)]
    got = {r.vec_id: r.n_links for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(80)[:, None] % 2 == np.arange(80) % 2)
    assert sum(got.values()) >= 0.95 * (linked.sum() - 80) and got[900] == got[901] == got[902] == 0
    assert all(got[i] <= linked[i].sum() - 1 for i in range(80))


def test_vector_codes_estimate_without_bias_and_decide_most_pairs():
    """Planted pairs of all similarities: none at the threshold is missed, few far below it are left to compute."""
    random = np.random.default_rng(5)
    base = random.standard_normal((1500, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    across = random.standard_normal(base.shape)
    across -= (across * base).sum(axis=1, keepdims=True) * base
    across /= np.linalg.norm(across, axis=1, keepdims=True)
    cosine = np.repeat([0.981, 0.75, 0.3], 500)[:, None]
    points = np.concatenate([base, cosine * base + np.sqrt(1 - cosine**2) * across])
    batch = pa.record_batch({"vec_id": np.arange(3000), "label_hash": np.zeros(3000, np.int64), "embedding": points.tolist()})
    [coded] = vectors._encode(iter([batch]))
    table = pa.Table.from_batches([coded]).append_column("right", pa.array(np.zeros(3000, np.int32)))
    found = set()
    for band in range(vectors.BANDS):
        block = table.append_column("band", pa.array(np.full(3000, band, np.int32)))
        found |= {(int(a), int(b)) for x, y in vectors._near_pairs(block) for a, b in zip(x, y)}
    hits = np.array([(i, i + 1500) in found for i in range(1500)]).reshape(3, 500).mean(axis=1)
    assert hits[0] > 0.98 and hits[1] < 0.1 and hits[2] == 0


@pytest.mark.parametrize("damage", ["cut off", "wrong byte", "wrong checksum"])
def test_whole_records_of_a_damaged_gzip_member_are_kept(damage):
    """Archives compressed as one member, deliberately damaged, with a sound member behind."""
    random = np.random.default_rng(7)
    make = lambda i: warc.make_record(f"urn:page:{i}", None, random.bytes(3000), None, "2024-01-01T00:00:00Z")
    member, after = gzip.compress(b"".join(map(make, range(60)))), gzip.compress(make(99))
    middle = len(member) // 2
    damaged = {
        "cut off": member[:middle],
        "wrong byte": member[:middle] + bytes([member[middle] ^ 255]) + member[middle + 1 :],
        "wrong checksum": member[:-8] + bytes(8),
    }[damage]
    found = list(warc.salvage(damaged + after))
    ids = [headers["warc-record-id"] for _, _, wrong, headers, _ in found if not wrong]
    assert ids[:28] == [f"<urn:page:{i}>" for i in range(28)] and ids[-1] == "<urn:page:99>"
    assert len(ids) == {"cut off": len(ids), "wrong byte": 60, "wrong checksum": 61}[damage]
    # Members and gaps cover every byte once.
    covered = sorted({(start, length) for start, length, *_ in found})
    assert sum(length for _, length in covered) == len(damaged + after)
    assert [r for r in warc.salvage(damaged) if r[2]]
