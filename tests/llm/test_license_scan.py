"""License phrases against a word-by-word search, and how overlapping hits are settled."""

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from soilscreen.llm import license_rules, license_scan

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def plain_phrases(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def summaries(docs):
    return {r.doc_id: r for r in license_scan.license_summary(license_scan.scan_licenses(docs)).collect()}


def test_phrases_are_found_wherever_they_stand(make_docs):
    rng = random.Random(2)
    parts = ["GNU", "General", "public", "License", "apache license", "CC-BY", "cc by", "MIT License.", "mit", "é", "\n", "k9", "_"]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices([*parts, "gnu general public license"], k=rng.randint(0, 40))) for _ in range(80)]
    found = summaries(make_docs(texts + [None, "", "MITlicense cc by"], "labels"))
    for i, text in enumerate(texts + [None, "", "MITlicense cc by"]):
        row = found[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == plain_phrases(text), text
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the Apache License, Version 2.0.", "apache,apache-2.0"),
        ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc-4.0"),
        ("Under the GNU Lesser General Public License v2.1", "lgpl-2.1"),
        ("SPDX-License-Identifier: MPL-2.0", "mpl-2.0"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy", "mit"),
        ("Copyright (c) 2020 Someone. All rights reserved.", "all-rights-reserved,copyright-notice"),
        ("licensed under the frobnicate terms", "other-license"),
        ("Common Development and Distribution License 1.0", "cddl-1.0"),
        ("under the European Union Public Licence v1.2", "eupl-1.2"),
        ("the X11 license", "mit"),
        ("the committee permitted a public meeting", ""),
    ],
)
def test_labels(make_docs, text, labels):
    assert summaries(make_docs([text]))[0].labels == labels


def test_there_are_hundreds_of_rules():
    assert len(license_rules.license_rules()) > 300


def _matches(rule):
    return st.tuples(st.just(rule), st.from_regex(rule.pattern, fullmatch=True, alphabet="abcdefghijklmnopqrstuvwxyz0123456789 "))


@settings(max_examples=1000, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.sampled_from(license_rules.license_rules()).flatmap(_matches))
def test_every_match_passes_the_filters_before_it(example):
    rule, text = example
    assert f" {rule.keyword} " in f" {text} " and re.search(license_scan.TELLING, text)


def test_odd_rows_and_empty_table(odd_docs, make_docs):
    rows = license_scan.license_summary(license_scan.scan_licenses(odd_docs)).collect()
    assert len(rows) == odd_docs.count() and all(r.n_base == 0 and r.labels == "" for r in rows)
    assert license_scan.license_summary(license_scan.scan_licenses(make_docs([]))).count() == 0
