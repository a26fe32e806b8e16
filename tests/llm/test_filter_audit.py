"""The filter audit against running every order of the filters, on made-up rows."""

import re
from itertools import permutations

import pytest

from ticketlens.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, labels):
    """Apply the filters one after the other, in all orders."""
    fails = {}
    for i, (doc, text, _) in enumerate(rows):
        words = WORD.findall(text or "")
        fails[i] = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text or "")) > 2 * len(text or ""),
            "D": bool(re.search(r"[#$%&*|]", text or "")),
            "E": any((other or "") == (text or "") and smaller < doc for smaller, other, _ in rows),
        }
    found, shares = {}, {}
    for part in {source or "" for _, _, source in rows}:
        mine = [i for i, row in enumerate(rows) if (row[2] or "") == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [i for i in left if fails[i][name]]
                left = [i for i in left if not fails[i][name]]
                shares[part, name] = shares.get((part, name), 0) + len(gone)
                found[part, "".join(order), step] = (
                    len(left),
                    len(gone),
                    sum(fails[i][name] for i in mine) - len(gone),
                    sum(fails[i][name] and sum(fails[i].values()) == 1 for i in mine),
                    sum(labels.get(rows[i][0], (0, 0))[0] == 1 for i in gone),
                    sum(labels.get(rows[i][0], (0, 0))[1] == 1 for i in gone),
                )
    return {(p, o, s): (*v, shares[p, o[s - 1]]) for (p, o, s), v in found.items()}


def test_all_orders(spark):
    long = " ".join(f"w{i}" for i in range(210))
    texts = [long, long, long + " $", "a b", None, "", "Jo " * 250, "x " * 300 + "#", long.upper(), long + "\n" + long + " " + long, "a b", "é" * 5000]
    rows = [(i, t, [None, "", "s1", "s2"][i % 4]) for i, t in enumerate(texts * 3)] + [(0, long, None)]
    labels = {i: (i % 2, i % 3 == 0 and 1 or None) for i in range(0, 30)}
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, part int")
    labelled = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_orders(filter_audit.failed_filters(docs, labelled), "ABCDE").collect()
    assert len(got) == 3 * 120 * 5
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == brute_force(rows, labels)


def test_an_empty_table_has_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.failed_filters(docs, labels), "ABCDE").count() == 0


@pytest.mark.parametrize("n", [2, 3, 5])
def test_weights_share_out_all_removals(n):
    weights = filter_audit.shapley_weights(n)
    everyone = (1 << n) - 1
    orders = len(list(permutations(range(n))))
    assert [sum(w[c] for w in weights) for c in range(1 << n)] == [0] * everyone + [orders]
