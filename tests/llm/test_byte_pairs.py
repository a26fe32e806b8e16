"""Byte-level BPE against the tiktoken library, on made-up texts."""

import os
import random

import pytest
import tiktoken

from ticketlens.llm import byte_pairs

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD = [None, "", " ", "\n\n x", "it's 'refused' 'r", "<|endoftext|>", "漢字 é \x00 𓀀", "x" * 70_000, " " * 9000 + "=", "ab" * 40 + "\t" * 5]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.Vocabulary(RANKS)


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={}).encode_ordinary


def made_up(seed, most=60):
    chance = random.Random(seed)
    return "".join(chance.choice("ab eE's1r \n\t  é漢😀.,-!the ing") for _ in range(chance.randint(0, most)))


def test_tables_are_encoded_and_decoded(spark, reference):
    texts = dict(enumerate(ODD + [made_up(i, 400) for i in range(300)] + ODD))
    docs = spark.createDataFrame([(i, t, [1]) for i, t in texts.items()], "doc_id long, text string, `a.b` array<int>").repartition(3)
    got = byte_pairs.decode(byte_pairs.encode(docs, RANKS), RANKS).select("doc.doc_id", "tokens", "decoded").collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row.doc_id] or ""
        assert row.tokens == reference(text) and bytes(row.decoded) == text.encode()


def test_changed_documents(spark, reference):
    rows = []
    for i in range(400):
        old, chance = made_up(i), random.Random(i)
        a, b = sorted((chance.randint(0, len(old)), chance.randint(0, len(old))))
        rows.append((i, old, reference(old), old[:a] + made_up(i + 1000, 6) + old[b:]))
    rows += [(400, None, None, "new"), (401, "old", reference("old"), None)]
    docs = spark.createDataFrame(rows, "doc_id long, old_text string, tokens array<int>, text string")
    got = byte_pairs.encode_changes(docs, RANKS).select("doc.doc_id", "tokens").collect()
    assert {r.doc_id: r.tokens for r in got} == {i: reference(new or "") for i, _, _, new in rows}


def test_prefixes_after_appending_and_replacing(vocabulary):
    for seed in range(300):
        chance, data = random.Random(seed), made_up(seed, 200).encode()
        a, b = sorted((chance.randint(0, len(data)), chance.randint(0, len(data))))
        prefixes = byte_pairs.PrefixTokens(vocabulary, data[:b])
        prefixes.append(data[b:])
        assert prefixes.last == byte_pairs.PrefixTokens(vocabulary, data).last
        new = chance.randbytes(3)
        prefixes.replace(a, b, new)
        assert prefixes.last == byte_pairs.PrefixTokens(vocabulary, data[:a] + new + data[b:]).last
