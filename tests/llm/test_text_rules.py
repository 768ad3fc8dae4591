"""Quality rules, source mixing and licence detection."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from prepline.llm import licenses, mixing, quality, words

# Made-up texts, some damaged on purpose.
TEXTS = [None, "", " \n\t", "one", "a b c a b c", "x y\nx y\n \n\nx  y\n", "é# <b>|$ ÀB", "w " * 60, "\n".join(f"line {i}" for i in range(80))]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    threes = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, t in enumerate(threes) if threes.count(t) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_plain_version():
    rng = random.Random(5)
    for text in TEXTS + ["".join(rng.choices("ab \n#é", k=200)) for _ in range(50)]:
        assert quality.text_counts(text)[:5] == plain_counts(text)


def test_words_with_a_common_beginning_are_no_repeats():
    # Made-up words that differ only after their first letters.
    text = " ".join(f"{'measure' * k}{end}" for k in (1, 2, 700) for end in ("ment", "able", "ring", "less", "ñtos", "ñado"))
    assert quality.text_counts(text)[:5] == plain_counts(text)
    assert plain_counts(text)[4] == 0
    assert [int(x) for x in words.powers(words.BYTE_BASE, 50)] == [pow(words.BYTE_BASE, k, 1 << 64) for k in range(50)]


def test_quality_keeps_prose_and_drops_junk(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))
    prose = [" ".join(word() for _ in range(200)) for _ in range(60)]
    junk = [" ".join(word() + "%%%" for _ in range(200)) for _ in range(10)] + [" ".join(word().upper() + "!!" for _ in range(200)) for _ in range(10)]
    rows = [(i, t, 0) for i, t in enumerate(prose + junk + TEXTS)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, kept int")
    got = {r.doc_id: r for r in quality.score_quality(docs).collect()}
    good = {*range(60), 80 + len(TEXTS) - 1}
    assert {i for i, r in got.items() if r.kept} == good
    assert sorted(r.doc_id for r in quality.keep_good(docs).collect()) == sorted([0, *good])
    assert quality.score_quality(docs.limit(0)).count() == quality.keep_good(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_votes_of_known_accuracy(seed):
    """Verdicts agree with Bayes' rule under the accuracies that made the votes."""
    rng, rules, size = np.random.default_rng(seed), 6, 60_000
    bad, good = (np.stack([a, 1 - a - b, b], axis=1) for a, b in (
        (rng.uniform(0.2, 0.6, rules), rng.uniform(0.02, 0.15, rules)), (rng.uniform(0.01, 0.12, rules), rng.uniform(0.2, 0.6, rules))))
    is_good = rng.random(size) < 0.75
    limits = np.where(is_good[:, None, None], good, bad).cumsum(axis=2)
    votes = (rng.random((size, rules))[:, :, None] > limits[:, :, :2]).sum(axis=2) - 1
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    chance = [share * np.prod([rate[k, patterns[:, k] + 1] for k in range(rules)], axis=0) for share, rate in ((0.25, bad), (0.75, good))]
    right = chance[1] / (chance[0] + chance[1])
    found = quality.fit_votes(patterns, counts)
    assert np.average(np.abs(found - right), weights=counts) < 0.06
    assert np.average((found > 0.5) != (right > 0.5), weights=counts) < 0.06


def test_one_weak_objection_is_outvoted(spark):
    rng = random.Random(9)
    word = lambda n: "".join(rng.choices("abcdefghij", k=n))
    prose = [" ".join([word(3).title(), *(word(rng.randint(2, 8)) for _ in range(170))]) for _ in range(200)]
    junk = [" ".join(word(5) + "%%%" for _ in range(200)) for _ in range(20)]
    # Long words, but prose in every other respect.
    odd = " ".join(word(16).title() if k % 3 == 0 else word(16) for k in range(150))
    docs = spark.createDataFrame(list(enumerate([*prose, *junk, odd])), "doc_id long, text string")
    assert {r.doc_id for r in quality.score_quality(docs).collect() if r.kept} == {*range(200), 220}


def test_texts_without_words_keep_the_limit_of_copies(spark):
    rows = [(i, "w " * 50, "b") for i in range(40)] + [(100, "w w", "a"), *((200 + i, x, "a") for i, x in enumerate(["", None, " "] * 5))]
    taken = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).groupBy("doc_id").count().collect()
    assert {r["count"] for r in taken if r.doc_id >= 100} == {3}


def test_mix_comes_near_targets(spark):
    rng = random.Random(7)
    rows = [(i, "w " * rng.randint(0, 40), rng.choices(["a", "b", "é", None, ""], [60, 5, 9, 2, 1])[0], 1) for i in range(4000)]
    rows += [(None, None, None, 1), (5, "w w", "a", 1), (5, "w w", "a", 1), (4001, "w", "tiny", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, plan int")
    plan = {r.key: r for r in mixing.plan_mix(docs).collect()}
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    left, full, total = set(order), set(), sum(sizes.values())
    while True:
        level = (total - sum(3 * sizes[s] for s in full)) / sum(weight[s] for s in left)
        over = {s for s in left if level * weight[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
        left -= over
    taken = {s: 0 for s in order}
    mixed = mixing.mix_sources(docs).collect()
    for r in mixed:
        taken[r.source] += len((r.text or "").split())
    for s in order:
        target = 3 * sizes[s] if s in full else level * weight[s]
        assert plan["" if s is None else f"={s}"].target == pytest.approx(target)
        assert abs(taken[s] - target) <= 20
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix_sources(docs.repartition(7)).collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_licenses(spark):
    texts = {
        1: None, 2: "", 3: "No licence here, mit and license apart", 4: "Released under the MIT\nLicense. The MIT-LICENSE!",
        5: "x Licensed under CC BY-NC 4.0.", 6: "This work is licensed under the GNU General Public License, version 3.",
        7: "Licensed under the Apache License, Version 2.0." + " pad" * 3000, 8: "MITé license", 9: "license license " * 500 + "mit license",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(5, texts[5], "y")], "doc_id long, text string, labels string")
    got = licenses.scan_licenses(docs).collect()
    assert len(got) == 10
    by = {r.doc_id: r for r in got}
    for i, text in texts.items():
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        starts = [(k, label) for p, label in licenses.PHRASES.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        assert (by[i].n_words, by[i].n_base) == (len(words), len(starts))
        assert (by[i].first_word, by[i].last_word) == ((min(starts)[0], max(starts)[0]) if starts else (None, None))
        assert by[i].base_labels == ",".join(sorted({x for _, x in starts}))
        assert set(filter(None, by[i].base_labels.split(","))) <= set(by[i].labels.split(","))
    assert by[5].labels == "cc-by-nc" and "gpl-3" in by[6].labels and by[3].labels == "" and by[8].labels == ""
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_every_notice_of_a_file_is_found(spark):
    notices = {label: text for label, text, _ in licenses.TEMPLATES}
    several = " -- ".join(notices.values())
    scattered = " ".join(sorted(set(several.split()))) + " pad" * 50
    rows = [(1, several), (2, f"{scattered} {notices['mpl']} {scattered}"), (3, "mozilla public license"), (4, f"{notices['bsd']}. {notices['lgpl']}")]
    # Common in the other files, so that the words of these notices are the less rare ones.
    rows += [(10 + i, "gnu lesser mozilla public") for i in range(20)]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(got[1].labels.split(",")) == set(notices)
    assert "mpl" in got[2].labels.split(",") and got[2].score == 1
    assert got[3].labels == "mpl" and got[3].score == 3 / 9
    assert {"bsd", "lgpl"} <= set(got[4].labels.split(","))


def test_phrases_of_notices_alone_are_no_licence(spark):
    rows = [(1, "We moved source and binary forms to the new folder"), (2, "Entry to the zoo is hereby granted free of charge to children"),
            (3, "You may modify and or distribute this software list to colleagues"),
            (4, "Redistribution and use in source and binary forms, with or without changes, are permitted"),
            (5, "Permission is hereby granted, free of charge, to any person who obtains a copy")]
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "", 2: "", 3: "", 4: "bsd", 5: "mit"}
