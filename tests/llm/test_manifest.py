import hashlib
import random
import zlib
from collections import defaultdict

from txscreen.llm import manifest


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(digests):
    """(root, for every leaf the digests beside its path as (left, right) pairs)."""
    paths, members = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, owners = [], []
        for start in range(0, len(digests), 16):
            run = digests[start : start + 16]
            for k in range(len(run)):
                for i in members[start + k]:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(H(*run))
            owners.append([i for m in members[start : start + 16] for i in m])
        digests, members = above, owners
    return digests[0], paths


def expected(rows):
    """doc_id to (leaf, subroot, root, proof, folded root), from nested lists."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in sorted(groups[s])]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    found = {}
    for s, top in zip(order, above):
        for row, path in zip(sorted(groups[s]), trees[s][1]):
            path = path + top
            text = row[4]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf((*row[:4], text))
            for left, right in path:
                folded = H(left, folded, right)
            found[row[0]] = (leaf(row), trees[s][0], root, H(*(a + b for a, b in path)), folded, folded == root)
    return found


SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string"


def test_proofs_equal_nested_lists(spark, scratch):
    rng = random.Random(8)
    sizes = {"big": 700, "run": 16, "run and one": 17, "lone": 1, None: 30, "": 2, "é": 5, "a:b": 3}
    sizes |= {f"site {i}": 1 + i % 3 for i in range(20)}
    rows = []
    for source, n in sizes.items():
        for _ in range(n):
            text = rng.choice([None, "", "no capitals", "Some Capitals É", "x" * 1000])
            rows.append((len(rows), source, rng.choice(["en", None]), rng.choice([None, 5]), text))
    spark.createDataFrame(rows, SCHEMA).repartition(7).write.parquet(f"{scratch}/documents.parquet")
    got = manifest.manifest_report(spark, scratch).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected(rows)
    assert {r.verified for r in got} == {True, False}


def test_repeated_rows_nulls_and_clashing_names(spark):
    rows = [(1, "s", 5), (1, "s", 5), (None, "s", 5), (None, None, None)]
    table = spark.createDataFrame(rows, "lo int, tree string, digest int")
    proved = manifest.proofs(table, manifest.row_digest(*[table[c] for c in table.columns]), "tree", "lo")
    got = proved.select("row", "root", manifest.recomputed_root(proved.leaf, proved.path).alias("folded")).collect()
    assert sorted(map(str, (tuple(r.row) for r in got))) == sorted(map(str, rows))
    assert all(r.root == r.folded for r in got)


def test_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert manifest.manifest_report(spark, scratch).count() == 0
