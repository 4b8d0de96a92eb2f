"""Customers with nearly equal names against a comparison of all pairs."""

import random
import re
from itertools import combinations

from ledgerkit.operators import same_person
from ledgerkit.operators.same_person import same_person_customers


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def changed(rng: random.Random, name: str, times: int) -> str:
    for _ in range(times):
        at = rng.randrange(len(name) + 1)
        name = rng.choice([name[:at] + name[at + 1 :], name[:at] + "é" + name[at:], name[:at] + "x" + name[at + 1 :]])
    return name


def test_equals_all_pairs(spark):
    rng = random.Random(8)
    # Made-up names of 1 to 70 characters, with copies at zero to eight edits.
    names = ["".join(rng.choice("abcdeé 𝒳") for _ in range(rng.choice([1, 8, 9, 10, 11, 19, 20, 21, 30, 45, 70]))) for _ in range(60)]
    names += [changed(rng, rng.choice(names), rng.randrange(9)) for _ in range(300)]
    names += ["Ann  Lee", "ann lee ", "ANN\tLEE", None, "", "   "]
    rows = [(k, name, rng.choice([30, 31, None]) if k < 300 else 40, "cust_2", k) for k, name in enumerate(names)]
    rows += [(k, "an earlier name", 40, "cust_1", 1) for k in range(0, 40)] + rows[:5]
    got = same_person_customers(spark.createDataFrame(rows, "cust_id long, name string, age int, src_file string, line_no long"))
    plain = {k: (re.sub(r"\s+", " ", name.lower()).strip(" "), age) for k, name, age, src, _ in rows
             if src == "cust_2" and name is not None and age is not None}
    expected = set()
    for (a, (x, age)), (b, (y, other)) in combinations(sorted(plain.items()), 2):
        if x and y and age == other and edits(x, y) <= max(len(x), len(y)) // 10:
            expected.add((a, b, edits(x, y)))
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len({e for _, _, e in expected}) > 4


def test_parts_of_names_are_not_broadcast(spark):
    rows = [(k, f"a made-up name {k}", 40, "cust_1", k) for k in range(20)]
    pairs = same_person_customers(spark.createDataFrame(rows, "cust_id long, name string, age int, src_file string, line_no long"))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    # Short names that differ too much are dropped in the join of their parts.
    assert re.search(r"SortMergeJoin \[key.*levenshtein", plan)


def test_long_names_give_few_parts(spark, monkeypatch):
    made, keys = [], same_person._keys
    monkeypatch.setattr(same_person, "_keys", lambda *a: made.append(keys(*a)) or made[-1])
    name = "".join(random.Random(3).choices("abcdefgh", k=300))  # a made-up name, and one with 30 edits
    near = "".join("x" if k % 10 == 5 else c for k, c in enumerate(name))
    names = spark.createDataFrame([(1, 40, name), (2, 40, near)], "name_id long, age int, name string")
    assert [tuple(r) for r in same_person.close_names(names).collect()] == [(1, 2, 30)]
    assert sum(parts.count() for parts in made) < 2 * 1000
