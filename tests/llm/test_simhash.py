"""Near-copy groups against comparing all fingerprints with each other."""

import random

import xxhash
from payscope.llm.components import connected_components
from payscope.llm.simhash import close_pairs, drop_near_duplicates, fingerprint, near_duplicates


def plain_fingerprint(text, n=3):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids, pairs):
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in pairs:
        x, y = sorted((top(a), top(b)))
        parent[y] = x
    return {i: top(i) for i in ids}


def test_fingerprint_of_odd_texts():
    for text in (None, "", " \n", "one", "One two", "a b c", "a b c d É é", "x " * 70_000, "a\tb\nc d"):
        assert fingerprint(text, 3) == plain_fingerprint(text)


def test_close_pairs_are_all_pairs_within_three_bits(spark):
    rng = random.Random(3)
    codes = set()
    for _ in range(60):
        code = rng.getrandbits(64)
        for _ in range(6):
            codes.add(code)
            for _ in range(rng.randint(1, 4)):
                code ^= 1 << rng.randrange(64)
    codes = sorted(codes | {0, 1, 2**64 - 1, 2**63})
    signed = [(i, c - (c >> 63 << 64)) for i, c in enumerate(codes)]
    got = close_pairs(spark.createDataFrame(signed, "id long, code long")).collect()
    want = {(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 3}
    assert {(max(r), min(r)) for r in got} == want


def test_components_of_paths_stars_and_rings(spark):
    rng = random.Random(1)
    path = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 200)]
    rest = [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)]
    edges = path + star + rest + [(5000, 5000)]
    rng.shuffle(edges)
    got = connected_components(spark.createDataFrame([*edges, (None, 3)], "x long, y long")).collect()
    want = groups({i for e in edges for i in e}, edges)
    assert {r.node: r.component for r in got} == {i: c for i, c in want.items() if i != c}


def test_groups_match_brute_force(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = [(1000, None), (1001, ""), (1002, " \t"), (1003, "one"), (1004, "ONE")]
    for doc in range(0, 900, 9):
        words = rng.choices(vocabulary, k=rng.choice((5, 60, 400)))
        for copy in range(9):
            rows.append((doc + copy, " ".join(words)))
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    codes = {d: plain_fingerprint(t) for d, t in rows}
    ids = sorted(codes)
    want = groups(ids, [(a, b) for a in ids for b in ids if a < b and (codes[a] ^ codes[b]).bit_count() <= 3])
    got = near_duplicates(spark.createDataFrame(rows + rows[:3], "doc_id long, text string").repartition(5)).collect()
    assert len(got) == len(rows) + 3
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.code % 2**64 for r in got} == codes
    assert len(set(want.values())) < len(ids) - 100


def test_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame([], "doc_id long, text string, code string, id int")
    assert near_duplicates(df).columns == ["doc_id", "code", "component_id"]
    assert near_duplicates(df).count() == 0
    one = spark.createDataFrame([(None, "x y z", "c", 1), (4, "x y z", "c", 1)], df.schema)
    assert [r.component_id for r in near_duplicates(one).collect()] == [4]


def test_rows_without_an_id_all_stay(spark):
    df = spark.createDataFrame([(None, "x y z"), (None, "x y z"), (4, "x y z"), (5, "x y z")], "doc_id long, text string")
    assert sorted(r.doc_id or 0 for r in drop_near_duplicates(df).collect()) == [0, 0, 4]
