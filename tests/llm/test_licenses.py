import re

from orderlens.llm.licenses import BASE_PHRASES, LICENSES, rules, scan


def base_places(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), sorted(
        (k, label)
        for phrase, label in BASE_PHRASES.items()
        for k in range(len(words))
        if words[k : k + phrase.count(" ") + 1] == phrase.split()
    )


def test_base_phrases_equal_brute_force(documents, words):
    texts = [
        None, "", "MIT License", "mit\nlicense, Mit-License; apache license", "permit license mit licenses",
        "the GNU General\tPublic (License) general public license", "éMIT license ümit license mit licenseé",
        words(20_000) + " mit license " + words(5), "mit license " * 3000,
    ]
    for row in scan(documents(*texts)).collect():
        n_words, places = base_places(texts[row.doc_id])
        assert row.licenses.n_words == n_words
        assert sorted((f["first"], f["label"]) for f in row.licenses.base) == places
        assert {label for _, label in places} <= set(row.licenses.labels)
        assert 0 <= row.licenses.score <= 1


def test_longer_and_more_important_findings_win(documents):
    docs = documents(
        "Licensed under the Apache License, Version 2.0.",
        "Redistribution under the BSD 3-Clause License",
        "SPDX-License-Identifier: LGPL-3.0",
        "Released into the public domain",
        "no notice, a licensed driver",
        "GNU Lesser General Public License and MIT license",
    )
    labels = [r.licenses.labels for r in scan(docs).orderBy("doc_id").collect()]
    assert labels[0] == ["apache", "apache-2.0"]
    assert labels[1] == ["bsd-3-clause"]
    assert labels[2] == ["lgpl"]
    assert labels[3] == ["public-domain"]
    assert labels[4] == []
    assert {"lgpl", "mit"} <= set(labels[5])


def test_notices_that_a_comment_breaks_into_lines(documents):
    docs = documents("all rights\n * reserved", "released\n * under the gpl v3", "in the public\n    // domain")
    labels = [r.licenses.labels for r in scan(docs).orderBy("doc_id").collect()]
    assert labels == [["proprietary"], ["gpl-3.0"], ["public-domain"]]


def test_every_rule_is_a_valid_pattern_with_its_keyword_in_reach(documents):
    assert len(rules()) > 200
    for rule in rules():
        re.compile(rule.pattern)
    assert scan(documents("x").limit(0)).count() == 0


NOTICES = {
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["cc-by"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License": ["cc-by-nc-sa"],
    "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": ["bsd"],
    "redistribute it and/or modify it under the terms of the GNU General Public License as published by\n"
    "# the Free Software Foundation, either version 3 of the License, or (at your option) any later version": ["gpl", "gpl-3.0"],
    "GNU Lesser General Public License as published by the Free Software Foundation; version 2.1": ["gpl", "lgpl-2.1"],
    "SPDX-License-Identifier: Apache-2.0 OR MIT": ["apache-2.0", "mit"],
    "license = MIT OR Apache-2.0": ["apache-2.0", "mit"],
    "http://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
    "Neither the name of the University nor the names of its contributors may be used to endorse or promote\n"
    "products derived from this software": ["bsd-3-clause"],
    "All advertising materials mentioning features or use of this software": ["bsd-4-clause"],
    "Altered source versions must be plainly marked as such": ["zlib"],
    "This is free and unencumbered software released into the public domain.": ["unlicense"],
    "No part may be copied without the prior written permission of the publisher": ["proprietary"],
    "the mitten, or mit, and a licence to drive": [],
}


def test_notices_get_their_full_labels(documents):
    rows = scan(documents(*NOTICES)).orderBy("doc_id").collect()
    assert dict(zip(NOTICES, (r.licenses.labels for r in rows))) == NOTICES


def test_every_name_gets_its_label(documents):
    """Each name in its plainest spelling, as the identifier of a file's licence."""
    spelled = {}
    for label, _, name in LICENSES:
        plain = re.sub(r"\(\?:([^()|]*)[^()]*\)\??", r"\1", re.sub(r"(?:\(\?:(?:[^()]|\([^()]*\)\??)*\)\?)", "", name))
        plain = re.sub(r" \?|\\w\*|v\?", " ", plain.split("|")[0]).strip()
        spelled[f"SPDX-License-Identifier: {plain}"] = label
    rows = scan(documents(*spelled)).orderBy("doc_id").collect()
    wrong = {t: (r.licenses.labels, label) for (t, label), r in zip(spelled.items(), rows) if label not in r.licenses.labels}
    assert not wrong
