"""Line deduplication, manifests and collocations against plain Python on small, odd tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from moodring.llm import line_dedup, manifest
from moodring.llm.collocations import _stripes, collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_repeated_lines_stay_in_the_last_document_only(spark):
    shared = [f"line {i} that many documents hold, É and all" for i in range(30)]
    rng = random.Random(8)
    texts = [(i, "\n".join(rng.choices(shared, k=4) + [f"  {rng.choice(shared).upper()}\t".replace("É", "é"), "short"])) for i in range(60)]
    texts += [(100, None), (101, ""), (102, "\n\n"), (None, shared[0]), (103, "é" * 39 + "\n" + shared[1] * 500), (7, "another text of the same document id"), (59, texts[59][1])]
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in texts], "doc_id long, text string, line string, n_lines int")
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(list)
    for doc_id, text in texts:
        for line in {key(x) for x in (text or "").split("\n")}:
            if len(line) >= 40:
                holders[line].append(-1 if doc_id is None else doc_id)

    def kept(doc_id, text):
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(holders.get(key(x), [])) < 5 or max(holders[key(x)]) == (-1 if doc_id is None else doc_id)]
        return str(doc_id), text if len(stay) == len(lines) else "\n".join(stay), len(lines), len(lines) - len(stay)

    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
    assert sorted(((str(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in got.collect()), key=str) == sorted((kept(*t) for t in texts), key=str)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_runs_leave_out_settled_lines_and_are_merged(spark):
    runs = line_dedup.LineRuns(min_docs=2)
    batch = lambda docs: spark.createDataFrame([(bytes([i]), docs, 9) for i in range(5)], "line binary, docs long, last long")
    for docs in (1, 1, 2, 1, 1):
        runs.add(batch(docs))
    assert [len(level) for level in runs.levels] == [1, 1]
    assert {r.docs for r in runs.levels[1][0].plain.collect()} == {4}  # the fourth batch met settled lines
    assert runs.levels[0][0].plain.count() == 0 and runs.repeated().count() == 5


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def test_positions_follow_the_order_of_completion():
    for leaves in (1, 2, 7, 8, 9, 64, 65, 520, 1000):
        done, width = [], leaves
        for level in range(manifest.height(leaves) + 1):
            done += [(min((node + 1) * 8**level, leaves), level, node) for node in range(width)]
            width = -(-width // 8)
        assert [manifest.position(level, node, leaves) for _, level, node in sorted(done)] == list(range(len(done)))


def tree(nodes):
    proofs, below = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for i, own in enumerate(below):
            run = nodes[i - i % 8:i - i % 8 + 8]
            for leaf in own:
                proofs[leaf] += "".join(run[:i % 8] + run[i % 8 + 1:])
        nodes, below = [digest(*nodes[i:i + 8]) for i in runs], [sum(below[i:i + 8], []) for i in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 4])  # with one level a builder, proofs go through several rounds
def test_manifest_proofs_with_odd_rows(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = [(i, "s", ["en", "fr"][i % 7 == 0], i, f"Text {i} é") for i in range(300)] + [(400 + i, None, f"l{i}", None, None) for i in range(9)]
    rows += [(None, None, None, None, None), (5, "s", "en", 5, "again"), (500, "", "", 0, ""), (501, "s", None, 1, "x" * 200_000), (8, "s", "en", 8, "Text 8 é")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    found = manifest.audit(docs.withColumn("received", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))), "received")
    values = lambda r: digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[1], r[2], r[3], r[4])))
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, values(row), row))
    trees = [(sorted(groups[lang]), tree([leaf[2] for leaf in sorted(groups[lang])])) for lang in sorted(groups, key=lambda x: (x is not None, x or ""))]
    root, tops = tree([subroot for _, (subroot, _) in trees])
    want = [(leaf, subroot, root, proof + top, row[0] is None or row[0] % 3 != 0 or row[4] in (None, "") or row[4] == row[4].lower())
            for (leaves, (subroot, proofs)), top in zip(trees, tops, strict=True) for (_, _, leaf, row), proof in zip(leaves, proofs, strict=True)]
    got = found.collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof, r.verified) for r in got) == sorted(want)
    assert all(r.verified == (r.folded_root == root) for r in got)
    assert manifest.audit(docs.limit(0)).count() == 0


def test_collocations_of_small_texts(spark):
    rng = random.Random(4)
    words = ["a", "b", "New", "york", "city", "hall", "é", "\x1cx", "x-y"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60)) + ["new York"] * (i % 3)).replace("a b", "a, b").replace("b b", "b\tb\n") for i in range(80)]
    rows = [(["en", None][i % 4 == 0], t, i) for i, t in enumerate(texts)] + [("de", None, 1), ("de", "", 2), ("fr", "of the " * 30_000, 3)]
    docs = spark.createDataFrame(rows, "lang string, text string, phrase int")
    counts, total = defaultdict(Counter), Counter()
    for lang, text, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(found)
            counts[lang or "und"].update(tuple(found[i:i + k]) for k in range(1, 6) for i in range(len(found) - k + 1))
    want = []
    for lang, times in counts.items():
        often = {p: a for p, a in times.items() if a >= 6 and len(p) > 1}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 10 * a >= 9 * times[p[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (times[p[:k]] * times[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), times[p[:k]], times[p[k:]]))
        want += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:20], 1)]
    assert sorted(map(tuple, collocations(docs, min_count=6, subsumed=90, best=20).collect())) == sorted(want)
    assert collocations(docs.limit(0)).count() == 0


def test_collocations_tell_a_frequent_phrase_once(spark, monkeypatch):
    told = spark.sparkContext.accumulator(0)

    def counted(*args):
        count = _stripes(*args)

        def rows(batches):
            for found in count(batches):
                if "prefix" in found:
                    told.add(len(found))
                yield found

        return rows

    monkeypatch.setattr("moodring.llm.collocations._stripes", counted)
    docs = spark.range(0, 40, 1, 20).selectExpr("'en' AS lang", "'red green blue' AS text")
    assert {(r.phrase, r.a) for r in collocations(docs, min_count=40, subsumed=101).collect()} == {("red green", 40), ("green blue", 40), ("red green blue", 40)}
    assert told.value == 3  # not once for each of the 20 blocks of text
