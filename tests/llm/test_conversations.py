import hashlib
import random
from functools import lru_cache

import pytest

from pricelab.llm.conversations import COUNTS, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """Cost and audit by trying every edit, with the role initials so far as state."""

    @lru_cache(maxsize=None)
    def best(at, last, inserts):
        found = []
        if inserts < 2:
            cost, audit = best(at, FOLLOWS[last], inserts + 1)
            found.append((cost + 3, "I" + audit))
        if at == len(rows):
            return min(found + ([(0, "")] if last in ("", "a") else []), default=(10**6, ""))
        initial, unwanted, truncated = rows[at]
        cost, audit = best(at + 1, last, 0)
        found.append((cost + 4, "D" + audit))
        if not unwanted:
            cost, audit = best(at + 1, FOLLOWS[last], 0)
            found.append((cost + 3 + 3 * truncated, "R" + audit))
            if initial == FOLLOWS[last] or (initial == "s" and last == ""):
                cost, audit = best(at + 1, initial, 0)
                found.append((cost + 3 * truncated, "K" + audit))
        return min(found)

    return best(0, "", 0)


def plain_report(turns):
    """The report of one conversation, turn by turn."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    rows, seen, counts = [], set(), dict.fromkeys(COUNTS, 0)
    known = [t for t, _, _ in turns if t is not None]
    counts["gaps"] = known[-1] - known[0] + 1 - len(set(known)) if known else 0
    turns = [(r or "", x or "") for _, r, x in turns]
    for role, text in turns:
        blank, copy = not text.strip(" \t\n\v\f\r"), (role, text) in seen
        cut = not blank and not copy and text.strip(" \t\n\v\f\r")[-1] not in ".!?"
        fault = "blank" if blank else "duplicate" if copy else "truncated" if cut else None
        if fault:
            counts[fault] += 1
        seen.add((role, text))
        rows.append((role[:1], blank or copy, cut))
    counts["illegal"] = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts["cost"], audit = cheapest(rows)
    lines, at, last = [], 0, ""
    for edit in audit:
        role, text = turns[at] if edit != "I" else ("", "")
        at += edit != "I"
        if edit == "D":
            continue
        last = role[:1] if edit == "K" else FOLLOWS[last]
        lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[last]}:{text}")
    return (*counts.values(), audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_turns(rng, n):
    """Chat turns made up for the test, most of them damaged."""
    texts = ["Yes.", "Why?", "no end", " \n", "", None, "Größe!", *(f"Line {i}." for i in range(n))]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    return [(rng.choice([None, i, i, i, 2 * i]), rng.choice(roles[:rng.choice([2, 8])]), rng.choice(texts)) for i in range(n)]


@pytest.mark.parametrize("chunk_bytes", [200, 1 << 20])
def test_repairs_are_the_cheapest(spark, chunk_bytes):
    rng = random.Random(11)
    found = {i: made_up_turns(rng, rng.choice([1, 2, 5, 12, 60])) for i in range(150)}
    # Turns without a usable role, or all alike, so that chunks cannot tell what follows.
    found[200] = [(i, "tool", f"Step {i}.") for i in range(80)] + [(99, "assistant", "Done.")]
    found[201] = [(1, "user", "Again.")] * 120 + [(2, "assistant", "Yes.")]
    found[None] = [(1, "user", "No id."), (2, "assistant", "None.")]
    rows = [(c, *t, "x") for c, turns in found.items() for t in turns]
    rng.shuffle(rows)
    repaired = repair_conversations(spark, spark.createDataFrame(rows, SCHEMA).repartition(5), chunk_bytes).cache()
    assert repaired.where("not whole").count() > (100 if chunk_bytes == 200 else -1)
    got = {r[0]: tuple(r)[1:] for r in repair_report(repaired).collect()}
    assert got == {c: plain_report(turns) for c, turns in found.items()}


def test_empty_table(spark):
    assert repair_report(repair_conversations(spark, spark.createDataFrame([], SCHEMA))).count() == 0
