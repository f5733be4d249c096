import re
from itertools import product

from cartwheel.llm.license_rules import LICENSES, PHRASES, TEXTS
from cartwheel.llm.licenses import scan_licenses


def scan(spark, texts):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, labels int")
    return {r.doc_id: r for r in scan_licenses(docs).collect()}


def test_phrases_equal_a_plain_search(spark):
    texts = [None, "", " ", "a", "MIT License", "mit\n--license, é MIT LICENSE licensed", "xmit license mit licenses",
             "the Apache license and GNU General, public; License v9. ", "émit license —mit license", "mit lic"]
    for i, row in scan(spark, texts).items():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[i] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_phrases) == (len(words), len(places)), texts[i]
        assert row.phrase_labels == ",".join(sorted({label for _, label in places}))
        starts = [k for k, _ in places]
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))


def test_longest_match_and_priority_decide(spark):
    rows = scan(spark, [
        "Released under the MIT License.",
        "Licensed under the Apache License, Version 2.0 (see below). SPDX-License-Identifier: GPL-2.0",
        "under CC BY-NC-SA 4.0, formerly CC BY 4.0", "GNU Lesser General Public License v2.1", "A license to drive."])
    assert [rows[i].labels for i in range(5)] == [
        "mit", "apache,apache-2.0,gpl-2.0", "cc-by-4.0,cc-by-nc-sa-4.0", "gpl,lgpl-2.1", ""]
    assert [(d.start, d.end) for d in rows[0].detections] == [(0, 30)]
    assert [rows[i].score for i in (0, 1, 2, 4)] == [0.95, 1.0, 0.8, 0.0]


def test_every_licence_is_found_by_its_tag(spark):
    rows = scan(spark, [f"SPDX-License-Identifier: {label.upper()}\n" for label, _, _ in LICENSES])
    assert [rows[i].detections[0].label for i in range(len(LICENSES))] == [label for label, _, _ in LICENSES]


def examples(pattern):
    """Texts that a pattern of groups, choices, optional parts and character classes matches, one for every choice."""
    def texts(parts):
        return ["".join(found) for found in product(*(part(*p) for p in parts))]

    def part(kind, value):
        match str(kind):
            case "LITERAL":
                return [chr(value)]
            case "ANY" | "NOT_LITERAL":
                return ['"']
            case "IN":
                return [chr(v) for k, v in value if str(k) == "LITERAL"]
            case "BRANCH":
                return [text for branch in value[1] for text in texts(branch)]
            case "SUBPATTERN":
                return texts(value[-1])
            case "MAX_REPEAT" | "MIN_REPEAT":
                low, _, inner = value
                return ([""] if low == 0 else []) + (texts(inner) if str(inner[0][0]) != "IN" or low or len(inner[0][1]) < 2 else [" "])
        raise ValueError(kind)

    return texts(re._parser.parse(pattern))


def test_every_wording_is_found_across_commented_lines(spark):
    cases = [(label, text) for label, _, pattern in LICENSES + TEXTS for text in examples(pattern)]
    rows = scan(spark, [text for _, text in cases] + [text.replace(" ", "\n * ") for _, text in cases])
    missed = [case for i, case in enumerate(cases * 2) if case[0] not in rows[i].labels.split(",")]
    assert not missed, (len(missed), missed[:20])


def test_expressions_and_licence_texts(spark):
    grant = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n// of this software and associated "
             'documentation files (the "Software"), to deal\n// in the Software without restriction')
    bsd = ("# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that "
           "the following conditions are met:\n# 2. Redistributions in binary form must reproduce the above copyright notice")
    rows = scan(spark, [
        "SPDX-License-Identifier: GPL-2.0+", "SPDX-License-Identifier: (MIT OR Apache-2.0) AND BSD-3-Clause\n", grant, bsd,
        bsd + "\n# 3. Neither the name of the owner may be used to endorse or promote products", "Apache License\n   Version 2.0",
        "SPDX-License-Identifier: ISC as in the MIT file"])
    assert [rows[i].labels for i in range(7)] == [
        "gpl-2.0", "apache-2.0,bsd-3-clause,mit", "mit", "bsd-2-clause", "bsd-3-clause", "apache,apache-2.0", "isc"]


def test_short_names_count_where_something_says_licence(spark):
    texts = {
        "License: MIT": "mit", "This tool is MIT licensed.": "mit", "MIT-licensed code": "mit", "He studied at MIT, with a licence.": "",
        "Licensed under the GNU GPL.": "gpl", "released under the BSD 3-Clause": "bsd-3-clause", 'license = "Apache-2.0"': "apache-2.0",
        '{"license": "ISC"}': "isc", "Licence: GPLv3+": "gpl-3.0", "License: LGPL-2.1-or-later": "lgpl-2.1",
        "the general, public license": "gpl", "No licence is needed to limit BSD or GPL.": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert {text: rows[i].labels for i, text in enumerate(texts)} == texts
    assert all((rows[i].score > 0) == bool(label) for i, label in enumerate(texts.values()))
    assert scan_licenses(docs.limit(0)).count() == 0
