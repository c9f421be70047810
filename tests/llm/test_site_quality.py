"""Document quality by accuracy on documents that the fit did not see."""

from __future__ import annotations

import math
import random

import pytest

from lectern.llm import site_quality


def made_up(rng, good):
    words = ["".join(rng.choice("abcdeghilmnorstu") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(20, 200))]
    return " ".join(words) + "." if good else " ".join(w + rng.choice(["###", "$$$", "%%"]) for w in words)


def test_held_out_accuracy_and_sites(spark):
    rng = random.Random(9)
    truth, rows = {}, []
    for i in range(800):
        host = rng.choice(["good.example", "bad.example", "small.example" if i % 40 == 0 else "good.example"])
        truth[i] = rng.random() < (0.95 if host != "bad.example" else 0.3)
        rows.append((i, made_up(rng, truth[i]), host, rng.choice(["/a", "/b"])))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, host string, path string")
    labels = spark.createDataFrame([(i, int(g)) for i, g in truth.items() if i % 2], "doc_id bigint, quality int")
    found = site_quality.site_quality(docs, labels, "host", "path").collect()
    unseen = [r for r in found if r.doc_id % 2 == 0]
    assert len(found) == len(rows) and sum(r.kept == truth[r.doc_id] for r in unseen) / len(unseen) > 0.97
    hosts = {r.host: r.host_quality for r in found}
    assert hosts["bad.example"] < hosts["small.example"] < 1 and hosts["bad.example"] < 0.5 < hosts["good.example"]


def test_toxic_prose_is_not_kept(spark):
    # Texts and insults are made up for the test; insults also occur in inflected forms.
    rng = random.Random(3)
    rows, truth = [], {}
    for i in range(800):
        good, toxic = rng.random() < 0.8, rng.random() < 0.3
        words = made_up(rng, good).split(" ")
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["Vilewort", "grubling"]) + rng.choice(["", "s", "ish,", "est"]))
        truth[i] = (int(good), int(toxic))
        rows.append((i, " ".join(words), "a.example", "/a"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, host string, path string")
    labels = spark.createDataFrame([(i, *t) for i, t in truth.items() if i % 2], "doc_id bigint, quality int, toxic int")
    unseen = [r for r in site_quality.site_quality(docs, labels, "host", "path").collect() if r.doc_id % 2 == 0]
    assert sum((r.quality >= 0.5) == truth[r.doc_id][0] for r in unseen) / len(unseen) > 0.97
    assert sum((r.toxicity > 0.5) == truth[r.doc_id][1] for r in unseen) / len(unseen) > 0.97
    assert sum(r.kept == (truth[r.doc_id] == (1, 0)) for r in unseen) / len(unseen) > 0.95


def test_labels_decide_where_texts_say_nothing(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, True), f"host{i % 7}.example", "/a") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, host string, path string")
    labels = spark.createDataFrame([(i, int(rng.random() < 0.9)) for i in range(0, 1200, 2)], "doc_id bigint, quality int")
    found = site_quality.site_quality(docs, labels, "host", "path").collect()
    assert sum(r.kept for r in found) / len(found) > 0.95
    assert 0.85 < sum(r.quality for r in found) / len(found) < 0.95


def test_posteriors_against_a_plain_version(spark):
    """Sites and posteriors worked out one by one from the evidence of each text."""
    rng = random.Random(8)
    good = lambda i: rng.random() < (0.2 if i % 5 == 0 else 0.9)
    truth = [good(i) for i in range(500)]
    rows = [(i, made_up(rng, truth[i] ^ (rng.random() < 0.1)), [None, "a", "b", "c", "d"][i % 5], f"/{i % 3}") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, host string, path string")
    labels = spark.createDataFrame([(i, int(truth[i])) for i in range(500)], "doc_id bigint, quality int")
    found = site_quality.site_quality(docs, labels, "host", "path").collect()

    odds = math.log(sum(truth) / (len(truth) - sum(truth)))
    chance = lambda x: 1 / (1 + math.exp(-x))
    own = {r.doc_id: chance(r.evidence + odds) for r in found}
    mean = sum(own.values()) / len(own)

    def groups(key):
        out = {}
        for r in found:
            out.setdefault(key(r), []).append(own[r.doc_id])
        return out

    def weight(groups):
        between = sum(len(g) * (sum(g) / len(g) - mean) ** 2 for g in groups.values()) - (len(groups) - 1) * mean * (1 - mean)
        return min(1e6, max(1.0, mean * (1 - mean) / (between / len(own)) - 1)) if between > 0 else 1e6

    hosts, paths = groups(lambda r: r.host), groups(lambda r: (r.host, r.path))
    for r in found:
        host, path = hosts[r.host], paths[r.host, r.path]
        host_quality = (sum(host) + weight(hosts) * mean) / (len(host) + weight(hosts))
        prior = (sum(path) - own[r.doc_id] + weight(paths) * host_quality) / (len(path) - 1 + weight(paths))
        quality = chance(r.evidence + math.log(prior / (1 - prior)))
        assert (r.host_quality, r.quality) == pytest.approx((host_quality, quality), rel=1e-6)


def test_sparse_sites_move_toward_the_mean(spark):
    alike = spark.createDataFrame([(100, 50.0)] * 20, "n bigint, s double")
    apart = spark.createDataFrame([(100, 90.0), (100, 10.0)] * 10, "n bigint, s double")
    assert site_quality.shrinkage(alike, 0.5) == 1e6 and site_quality.shrinkage(apart, 0.5) < 3


def test_odd_documents(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 40)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    found = site_quality.site_quality(odd_docs, labels)
    assert found.count() == odd_docs.count() and found.where("quality is null or kept is null").count() == 0
    kept = site_quality.good_documents(odd_docs, labels)
    assert kept.columns == odd_docs.columns and kept.count() == found.where("kept").count()
    for none in (labels.limit(0), labels.where("quality = 1")):
        assert site_quality.good_documents(odd_docs, none).count() == odd_docs.count()
    assert site_quality.site_quality(no_docs, labels).collect() == []
