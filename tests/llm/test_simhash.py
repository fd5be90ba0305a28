import re

import pytest
import xxhash

from pricelab.llm.graph import connected_components
from pricelab.llm.simhash import close_pairs, near_duplicates


def plain_fingerprint(text, n=3):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    runs = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits):
    """Smallest id reachable over links of at most ``bits`` bits, by repeated passes."""
    group = dict(prints and {k: k for k, _ in prints})
    changed = True
    while changed:
        changed = False
        for a, fa in prints:
            for b, fb in prints:
                if (fa ^ fb).bit_count() <= bits and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_groups_match_brute_force(spark):
    base = " ".join(f"word{i % 37} item{i}" for i in range(120))
    texts = [base, base.upper().replace("WORD", "word"), base + " tail", base.replace("item7 ", "other "), None, "",
             " \t\n", "one", "One", "one two", "ÀB c d e f", base, base + " " + base, "x " * 5000, "one two three four"]
    rows = [(i * 3 + 1, t, "extra", 1.0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string, component_id double")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(spark, docs).collect()}
    prints = [(r[0], plain_fingerprint(r[1])) for r in rows]
    groups = plain_groups(prints, 2)
    assert got == {k: (f"{p:016x}", groups[k]) for k, p in prints}


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(5, "a b c d"), (5, "a b c d"), (None, "a b c d")], schema)
    assert [r.component_id for r in near_duplicates(spark, docs).collect()] == [5, 5, 5]
    assert near_duplicates(spark, spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_every_close_pair_is_found(spark, bits):
    seeds = [0, 2**64 - 1, 0x0123456789ABCDEF]
    flips = [(0,), (31,), (32,), (63,), (3, 40), (3, 4), (33, 62), (1, 2, 3), (1, 2, 60), (30, 31, 63)]
    prints = sorted({s ^ sum(1 << b for b in f) for s in seeds for f in [(), *flips]})
    signed = [p - (p >> 63 << 64) for p in prints]
    found = {(r.a, r.b) for r in close_pairs(spark.createDataFrame([(p,) for p in signed], "fp long"), bits).collect()}
    wanted = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= bits}
    assert found == wanted


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(1000, 1000 + i) for i in range(50)]
    links = spark.createDataFrame(chain[::-1] + star + [(7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(spark, links).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{1000 + i: 1000 for i in range(50)}}
