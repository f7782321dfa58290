"""The manifest, whitening and compression scores against plain versions."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seasonscope.llm import compression, merkle, whitening

DOCS = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf the neighbours on its path with the side they stand on."""
    proofs, level = {k: [] for k in range(len(leaves))}, [(h, [k]) for k, h in enumerate(leaves)]
    while len(level) > 1:
        runs, level = [level[k : k + 2] for k in range(0, len(level), 2)], []
        for run in runs:
            for side, (_, own) in enumerate(run):
                for k in own:
                    proofs[k] += [h for other, (h, _) in enumerate(run) if other != side]
            level.append((sha(*[h for h, _ in run]), [k for _, own in run for k in own]))
    return level[0][0], proofs


@pytest.mark.parametrize("bits", [1, 2, 12])
def test_manifest_equals_the_plain_tree(spark, bits):
    rng = random.Random(4)
    langs = {None: 1, "": 2, "de": 7, "en": 20, "é": 5, "zz": 1}
    rows = [(k, rng.choice([None, "a"]), lang, rng.choice([None, k]), rng.choice([None, "", "tëxt " * k]), "x", "y")
            for k, lang in enumerate(lang for lang, n in langs.items() for _ in range(n))]
    rng.shuffle(rows)
    if bits > 1:
        rows += rows[:2]  # repeated rows are leaves of their own
    leaf = {r: sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[1], r[2], r[3], r[4])]) for r in rows}
    expected, groups = {}, {}
    for lang in sorted(langs, key=lambda x: (x is not None, (x or "").encode())):
        groups[lang] = sorted((r for r in rows if r[2] == lang), key=lambda r: r[0])
    trees = {lang: plain_tree([leaf[r] for r in own]) for lang, own in groups.items()}
    root, above = plain_tree([trees[lang][0] for lang in groups])
    for place, (lang, own) in enumerate(groups.items()):
        for k, r in enumerate(own):
            expected.setdefault(r[0], set()).add((leaf[r], trees[lang][0], root, sha(*trees[lang][1][k], *above[place])))
    changed = F.col("n_chars") + F.when(F.col("doc_id") % 3 == 0, 1).otherwise(0)
    got = merkle.manifest(spark.createDataFrame(rows, DOCS).repartition(4), {"n_chars": changed}, bits=bits).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[1:5] in expected[r.doc_id]
    tampered = {r[0] for r in rows if r[0] % 3 == 0 and r[3] is not None}
    assert {r.doc_id for r in got if not r.verified} == tampered
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_manifest_of_odd_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert merkle.manifest(empty).count() == 0
    (row,) = merkle.manifest(spark.createDataFrame([(None,) * 7], DOCS)).collect()
    assert row.doc_id is None and row.verified and row.leaf == row.subroot == row.root == sha("-----")
    assert row.proof_sha256 == sha()


def test_only_missing_nodes_are_fetched():
    # Leaves 0 to 3 and 6 of 7 derive all inner nodes but that over 4 and 5.
    assert merkle.missing_nodes([0, 1, 2, 3, 6], 7) == [(1, 2)]
    assert merkle.missing_nodes([5], 6) == [(0, 4), (2, 0)]


VECTORS = "vec_id long, embedding array<float>, n long, whitened string"


def test_whitening_equals_the_plain_covariance(spark):
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5))).astype(np.float32)
    rows = [(k, v.tolist(), 1, "clash") for k, v in enumerate(points)]
    rows += [(500 + k, points[0].tolist(), 1, None) for k in range(100)]
    rows += [(900, None, 1, ""), (901, [1.0, None, 0.0, 0.0, 0.0], 1, ""), (902, [float("nan")] * 5, 1, ""),
             (903, [float("inf")] * 5, 1, ""), (904, [1.0], 1, ""), (905, [], 1, "")]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(3)).collect()
    x = np.floor(256 * points.astype(float))
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variances, directions = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    assert len(got) == 300 * 4 and {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    found = {(r.vec_id, r.component): r for r in got}
    for c in range(1, 5):
        own = (x - sums / n) @ directions[:, -c] / np.sqrt(variances[-c])
        mine = np.array([found[k, c].whitened for k in range(200)])
        assert np.allclose(mine, own) or np.allclose(mine, -own)
        assert found[0, c].explained == pytest.approx(variances[-c] / variances.sum())
        assert found[599, c].whitened == found[0, c].whitened
    assert [int(found[k, 1].deviation) for k in range(200)] == [int(((n * v - sums) ** 2).sum()) for v in x]


def test_whitening_keeps_very_large_numbers_exact(spark):
    rows = [(k, [v, 1.0], 1, "") for k, v in enumerate([3e12, -3e12, 1e12, 5.0])]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS.replace("float", "double"))).collect()
    x = [int(256 * r[1][0]) for r in rows]
    assert {r.vec_id: int(r.deviation) for r in got} == {k: (4 * v - sum(x)) ** 2 for k, v in enumerate(x)}
    assert {r.component for r in got} == {1} and {r.explained for r in got} == {1.0}


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]] * 3])
def test_vectors_without_variance_give_no_rows(spark, vectors):
    rows = [(k, v, 1, "") for k, v in enumerate(vectors)]
    assert whitening.whiten(spark.createDataFrame(rows, VECTORS)).count() == 0


def made_up_texts(rng, good, n):
    """Invented prose, or the same with signs stuck to its words."""
    words = ["stone", "river", "under", "bright", "morning", "walked", "the", "and", "quiet", "garden"]
    mark = "" if good else rng.choice(["###", "$$$", "!!"])
    return " ".join(rng.choice(words) + mark for _ in range(n))


def test_quality_scores_tell_held_out_texts_apart(spark):
    rng = random.Random(8)
    rows = [(k, made_up_texts(rng, k % 4 > 0, rng.randrange(20, 200)), int(k % 4 > 0)) for k in range(800)]
    odd = [(9001, None), (9002, ""), (9003, "river " * 50_000), (9001, None)]
    docs = spark.createDataFrame([(k, t, "clash", "clash") for k, t, _ in rows] + [(*r, "", "") for r in odd],
                                 "doc_id long, text string, score string, size string")
    labels = spark.createDataFrame([(k, q) for k, _, q in rows] + [(5, None), (7, 1)], "doc_id long, quality int")
    got = compression.score(docs, labels).collect()
    truth = {k: q for k, _, q in rows}
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(got) == 804 and len(held) > 100
    assert sum(r.predicted == truth[r.doc_id] for r in held) > 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in got)
    assert len({r.score for r in got if r.doc_id in (9001, 9002)}) == 1


def test_quality_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in compression.score(docs, none).collect()} == {0.5}
    assert {r.predicted for r in compression.score(docs, docs.selectExpr("doc_id", "0 AS quality")).collect()} == {0}
    assert compression.score(docs.limit(0), none).count() == 0
