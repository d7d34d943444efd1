"""The manifest against a plain computation of the same tree."""

import hashlib
import random

import pytest

from meteoframe.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest int, received string"


def hashed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(doc_id, text, lang, source, n_chars):
    fields = (doc_id, source, lang, n_chars, text)
    return hashed(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields))


def plain_tree(nodes):
    """The root over ``nodes`` and each node's siblings on the way up."""
    ways, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, place in zip(ways, places):
            run = place // 16 * 16
            way.append(("".join(nodes[run:place]), "".join(nodes[place + 1:run + 16])))
        nodes = [hashed(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        places = [place // 16 for place in places]
    return nodes[0], ways


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "": 16, "b": 17, "é": 300, "z": 1}, {f"s{i:02}": 1 + i % 3 for i in range(40)}])
def test_manifest(spark, sizes):
    draw = random.Random(1)
    rows = []
    for source, size in sizes.items():
        for i in draw.sample(range(10_000), size):
            text = draw.choice([None, "", "Ab é", "x\ny" * 50]) if size > 1 else "One"
            rows.append((i * 100 + len(sizes), text, draw.choice([None, "en"]), source, draw.choice([None, 7]), 0,
                         text and text.lower()))
    draw.shuffle(rows)
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), "received")
    found = found.select("*", merkle.folded(found.received_leaf, found.steps).alias("folded"),
                         merkle.proof_digest(found.steps).alias("proof")).collect()
    by_source = {}
    for row in sorted(rows, key=lambda row: row[0]):
        by_source.setdefault(row[3], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([plain_leaf(*row[:5]) for row in by_source[s]]) for s in sources]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    expected = {}
    for source, (subroot, ways), top in zip(sources, trees, tops):
        for row, way in zip(by_source[source], ways):
            expected[row[0], source] = (plain_leaf(*row[:5]), subroot, root, way + top, row[1] == row[6])
    assert len(found) == len(rows)
    for row in found:
        leaf, subroot, root, way, same = next(v for (i, s), v in expected.items() if i == row.doc_id and v[0] == row.leaf)
        assert (row.subroot, row.root, [tuple(step) for step in row.steps]) == (subroot, root, way)
        assert row.proof == hashed(*(left + right for left, right in way))
        assert (row.folded == root) == same


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, "a", "en", "s", 1, 0, "a")] * 20 + [(None, "b", "en", "s", 1, 0, "b")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = merkle.manifest(docs).collect()
    root, _ = plain_tree([plain_leaf(None, "b", "en", "s", 1)] + [plain_leaf(1, "a", "en", "s", 1)] * 20)
    assert len(found) == 21 and {(row.subroot, row.root) for row in found} == {(root, root)}
    assert merkle.manifest(docs.limit(0)).count() == 0
