"""Signatures of software and content licences.

Each licence has a label, patterns of its name and for each a keyword that
every text with that name holds. Rules for machine readable tags, licence
notices and bare names follow from them. The wording and the addresses of the
licences themselves have signatures of their own.

A blank in a pattern stands for any white space, with comment marks where a
line breaks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

#: Phrases that are counted wherever their words stand in a row, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: White space, or a line break with the comment marks around it.
GAP = r"(?:[ \t*#/|]*+[\r\n][\s*#/;%!>|-]*+|[ \t\x{a0}]++)"
VERSION = r"(?:,? ?\(?(?:version|v\.?) ?| v?|-v?)"

#: label, keyword (lower case), name pattern
LICENSES = [
    ("0bsd", "0bsd", r"0BSD"),
    ("0bsd", "clause", r"(?:BSD Zero[- ]Clause|Zero[- ]Clause BSD)(?: License)?"),
    ("afl-3.0", "academic free", rf"Academic Free License{VERSION}3\.0"),
    ("agpl-1.0", "affero", rf"Affero General Public License{VERSION}1(?:\.0)?"),
    ("agpl-3.0", "affero", rf"(?:GNU )?Affero General Public License{VERSION}3(?:\.0)?"),
    ("apache-1.1", "apache", rf"Apache (?:Software )?License{VERSION}1\.1"),
    ("apache-2.0", "apache", rf"Apache (?:Software )?License{VERSION}2(?:\.0)?"),
    ("apache-2.0", "apache", r"Apache(?:-| )2(?:\.0)?(?: License)?"),
    ("apsl-2.0", "apple public", rf"Apple Public Source License{VERSION}2(?:\.0)?"),
    ("artistic-1.0", "artistic", rf"Artistic License{VERSION}1\.0"),
    ("artistic-2.0", "artistic", rf"Artistic License{VERSION}2\.0"),
    ("beerware", "beer", r"Beer-?ware License"),
    ("blueoak-1.0.0", "blue oak", r"Blue Oak Model License(?: 1\.0\.0)?"),
    ("bsd-1-clause", "bsd", r"BSD 1[- ]Clause(?: License)?"),
    ("bsd-2-clause", "bsd", r"(?:Simplified BSD|BSD 2[- ]Clause|BSD-2-Clause|(?:2|Two)[- ]Clause BSD|FreeBSD) License"),
    ("bsd-3-clause", "bsd", r"(?:(?:New|Modified|Revised) BSD|BSD 3[- ]Clause|BSD-3-Clause|(?:3|Three)[- ]Clause BSD) License"),
    ("bsd-4-clause", "bsd", r"(?:Original BSD|BSD 4[- ]Clause|BSD-4-Clause|(?:4|Four)[- ]Clause BSD) License"),
    ("bsd", "bsd", r"BSD(?:-style| style)? Licen[cs]e"),
    ("bsl-1.0", "boost", rf"Boost Software License(?:{VERSION}1\.0)?"),
    ("busl-1.1", "business source", r"Business Source License(?: 1\.1)?"),
    ("cc0-1.0", "cc0", r"CC0(?:[- ]1\.0)?(?: Universal)?"),
    ("cddl-1.0", "common development", rf"Common Development and Distribution License(?:{VERSION}1\.0)?"),
    ("cecill-2.1", "cecill", rf"CeCILL(?: Free Software License Agreement)?{VERSION}2\.1"),
    ("cpl-1.0", "common public", rf"Common Public License(?:{VERSION}1\.0)?"),
    ("ecl-2.0", "educational community", rf"Educational Community License{VERSION}2\.0"),
    ("elastic-2.0", "elastic", r"Elastic License(?: 2\.0)?"),
    ("epl-1.0", "eclipse", rf"Eclipse Public License{VERSION}1\.0"),
    ("epl-2.0", "eclipse", rf"Eclipse Public License{VERSION}2\.0"),
    ("eupl-1.2", "european union public", rf"European Union Public Licen[cs]e{VERSION}1\.2"),
    ("gfdl-1.3", "free documentation", rf"GNU Free Documentation License(?:{VERSION}1\.3)?"),
    ("gpl-1.0", "general public", rf"(?:GNU )?General Public License{VERSION}1(?:\.0)?"),
    ("gpl-2.0", "general public", rf"(?:GNU )?General Public License{VERSION}2(?:\.0)?"),
    ("gpl-3.0", "general public", rf"(?:GNU )?General Public License{VERSION}3(?:\.0)?"),
    ("gpl-1.0", "gpl", rf"(?:GNU )?GPL(?:{VERSION}|v)?1(?:\.0)?"),
    ("gpl-2.0", "gpl", rf"(?:GNU )?GPL(?:{VERSION}|v)?2(?:\.0)?"),
    ("gpl-3.0", "gpl", rf"(?:GNU )?GPL(?:{VERSION}|v)?3(?:\.0)?"),
    ("lgpl-2.0", "lgpl", rf"(?:GNU )?LGPL(?:{VERSION}|v)?2(?:\.0)?"),
    ("lgpl-2.1", "lgpl", rf"(?:GNU )?LGPL(?:{VERSION}|v)?2\.1"),
    ("lgpl-3.0", "lgpl", rf"(?:GNU )?LGPL(?:{VERSION}|v)?3(?:\.0)?"),
    ("agpl-3.0", "agpl", rf"(?:GNU )?AGPL(?:{VERSION}|v)?3(?:\.0)?"),
    ("isc", "isc", r"ISC License"),
    ("lgpl-2.0", "library general", rf"GNU Library General Public License(?:{VERSION}2(?:\.0)?)?"),
    ("lgpl-2.1", "lesser", rf"(?:GNU )?Lesser General Public License{VERSION}2\.1"),
    ("lgpl-3.0", "lesser", rf"(?:GNU )?Lesser General Public License{VERSION}3(?:\.0)?"),
    ("lppl-1.3c", "latex", rf"LaTeX Project Public License(?:{VERSION}1\.3c?)?"),
    ("mit", "mit", r"MIT License"),
    ("mit-0", "no attribution", r"MIT No Attribution(?: License)?"),
    ("mpl-1.1", "mozilla", rf"Mozilla Public License{VERSION}1\.1"),
    ("mpl-2.0", "mozilla", rf"Mozilla Public License{VERSION}2\.0"),
    ("ms-pl", "microsoft public", r"Microsoft Public License"),
    ("ms-rl", "microsoft reciprocal", r"Microsoft Reciprocal License"),
    ("ncsa", "ncsa", r"University of Illinois/NCSA Open Source License"),
    ("odbl-1.0", "open database", r"Open Database License(?: v?1\.0)?"),
    ("ofl-1.1", "open font", rf"SIL Open Font License(?:{VERSION}1\.1)?"),
    ("osl-3.0", "open software", rf"Open Software License{VERSION}3\.0"),
    ("php-3.01", "php", rf"PHP License{VERSION}3\.01"),
    ("postgresql", "postgresql", r"PostgreSQL License"),
    ("psf-2.0", "python software", r"Python Software Foundation License(?: Version 2)?"),
    ("ruby", "ruby", r"Ruby License"),
    ("sspl-1.0", "server side public", r"Server Side Public License(?:,? v(?:ersion )?1)?"),
    ("unlicense", "unlicense", r"The Unlicense"),
    ("upl-1.0", "universal permissive", rf"Universal Permissive License(?:{VERSION}1\.0)?"),
    ("vim", "vim", r"Vim License"),
    ("wtfpl", "wtfpl", r"WTFPL"),
    ("zlib", "zlib", r"zlib License"),
    ("zpl-2.1", "zope", rf"Zope Public License{VERSION}2\.1"),
]


_SHARE, _NC, _ND = r"Share ?Alike", r"Non-?Commercial", r"No ?Deriv(?:s|atives)"
LICENSES += [
    (f"cc-{kind}-{version}", version,
     rf"(?:CC[- ]{kind.upper()}|Creative Commons {words}(?: License)?){VERSION}{re.escape(version)}")
    for kind, words in [
        ("by", "Attribution"), ("by-sa", f"Attribution[- ]{_SHARE}"), ("by-nc", f"Attribution[- ]{_NC}"),
        ("by-nd", f"Attribution[- ]{_ND}"), ("by-nc-sa", f"Attribution[- ]{_NC}[- ]{_SHARE}"),
        ("by-nc-nd", f"Attribution[- ]{_NC}[- ]{_ND}")]
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
]

_FSF = r" as published by the Free Software Foundation[,;:]? (?:either )?version "
_MIT = (r"Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        r"documentation files \(the .?.?Software.?.?\), to deal ")
_ISC = r"Permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted"
_BSD = r"Redistribution and use in source and binary forms, with or without modification, are permitted"
_ENDORSE = r"[\s\S]{0,900}?used to endorse or promote products"

#: Wording and addresses of licences: label, keyword, pattern. Of two that match the same text the first one counts.
TEXTS = [
    ("mit", "permission is hereby granted", rf"{_MIT}in the Software"),
    ("mit-0", "permission is hereby granted", rf"{_MIT}in the Software[\s\S]{{0,300}}?furnished to do so\. THE SOFTWARE IS PROVIDED"),
    ("ncsa", "permission is hereby granted", rf"{_MIT}with the Software"),
    ("json", "for good, not evil", r"The Software shall be used for Good, not Evil"),
    ("bsl-1.0", "permission is hereby granted",
     r"Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("isc", "permission to use", rf"{_ISC}, provided that the above copyright notice"),
    ("0bsd", "permission to use", rf"{_ISC}\."),
    ("postgresql", "written agreement",
     r"Permission to use, copy, modify,? and distribute this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted"),
    ("hpnd", "permission to use",
     r"Permission to use, copy, modify,?(?: and)? distribute(?:,? and sell)? this software and its documentation for any purpose(?: and without fee| is hereby granted without fee)"),
    ("apache-1.1", "end-user documentation",
     rf"{_BSD}[\s\S]{{0,900}}?end-user documentation included with the redistribution{_ENDORSE}"),
    ("bsd-4-clause", "advertising materials", rf"{_BSD}[\s\S]{{0,900}}?All advertising materials mentioning features{_ENDORSE}"),
    ("bsd-3-clause", "redistribution and use", rf"{_BSD}{_ENDORSE}"),
    ("bsd-2-clause", "redistribution and use", rf"{_BSD}[\s\S]{{0,600}}?Redistributions in binary form must reproduce"),
    ("bsd", "redistribution and use", _BSD),
    ("zlib", "express or implied warranty",
     r"This software is provided .{1,3}as-is.{1,3} without any express or implied warranty\. In no event will the authors? be held liable"),
    ("unlicense", "unencumbered", r"This is free and unencumbered software released into the public domain"),
    ("wtfpl", "you want to public", r"DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE"),
    ("beerware", "a beer in return", r"you can buy me a beer in return"),
    ("cc0-1.0", "waived all copyright", r"has waived all copyright and related or neighboring rights"),
    ("public-domain", "public domain", r"(?:dedicated to|placed in|released into|hereby in) the public domain"),
    ("gpl-1.0", "free software foundation", rf"GNU General Public License{_FSF}1"),
    ("gpl-2.0", "free software foundation", rf"GNU General Public License{_FSF}2"),
    ("gpl-3.0", "free software foundation", rf"GNU General Public License{_FSF}3"),
    ("lgpl-2.0", "free software foundation", rf"GNU (?:Library|Lesser) General Public License{_FSF}2(?:\.0)?"),
    ("lgpl-2.1", "free software foundation", rf"GNU Lesser General Public License{_FSF}2\.1"),
    ("lgpl-3.0", "free software foundation", rf"GNU Lesser General Public License{_FSF}3"),
    ("agpl-3.0", "free software foundation", rf"GNU Affero General Public License{_FSF}3"),
    ("gpl-2.0", "general public", r"version 2(?:\.0)? of the (?:GNU )?General Public License"),
    ("gpl-3.0", "general public", r"version 3(?:\.0)? of the (?:GNU )?General Public License"),
    ("lgpl-2.1", "lesser general", r"version 2\.1 of the (?:GNU )?Lesser General Public License"),
    ("lgpl-3.0", "lesser general", r"version 3(?:\.0)? of the (?:GNU )?Lesser General Public License"),
    ("agpl-3.0", "affero", r"version 3(?:\.0)? of the (?:GNU )?Affero General Public License"),
    ("apache-2.0", "apache.org", r"apache\.org/licenses/LICENSE-2\.0"),
    ("mit", "opensource.org", r"opensource\.org/licenses?/mit(?:-license)?"),
    ("bsd-2-clause", "opensource.org", r"opensource\.org/licenses?/bsd-2-clause"),
    ("bsd-3-clause", "opensource.org", r"opensource\.org/licenses?/bsd-3-clause"),
    ("isc", "opensource.org", r"opensource\.org/licenses?/isc"),
    ("gpl-2.0", "gnu.org", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0"),
    ("gpl-3.0", "gnu.org", r"gnu\.org/licenses/gpl-3\.0"),
    ("lgpl-2.1", "gnu.org", r"gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1"),
    ("lgpl-3.0", "gnu.org", r"gnu\.org/licenses/lgpl-3\.0"),
    ("agpl-3.0", "gnu.org", r"gnu\.org/licenses/agpl-3\.0"),
    ("mpl-2.0", "mozilla.org", r"mozilla\.org/MPL/2\.0"),
    ("epl-2.0", "eclipse.org", r"eclipse\.org/legal/epl-(?:2\.0|v20)"),
    ("epl-1.0", "eclipse.org", r"eclipse\.org/legal/epl-v10"),
    ("cc0-1.0", "creativecommons.org", r"creativecommons\.org/publicdomain/zero/1\.0"),
    *((f"cc-{kind}-{version}", "creativecommons.org", rf"creativecommons\.org/licenses/{kind}/{re.escape(version)}")
      for kind in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd") for version in ("1.0", "2.0", "2.5", "3.0", "4.0")),
]


#: Names that mean a licence only where something says so ("License: MIT", "MIT licensed", "under the GNU GPL"): label, keyword, pattern.
SHORT_NAMES = [
    ("mit", "mit", r"(?:MIT|Expat|X11)"), ("apache", "apache", r"Apache"), ("apache-2.0", "apache", r"Apache[- ]?v?2(?:\.0)?"),
    ("bsd", "bsd", r"BSD"), ("bsd-2-clause", "bsd", r"BSD[- ]2(?:[- ]Clause)?"), ("bsd-3-clause", "bsd", r"BSD[- ]3(?:[- ]Clause)?"),
    ("gpl", "gpl", r"(?:GNU )?GPL"), ("lgpl", "lgpl", r"(?:GNU )?LGPL"), ("agpl", "agpl", r"(?:GNU )?AGPL"),
    ("gpl-2.0", "gpl", r"GPL-?v?2(?:\.0)?(?:\+|-only|-or-later)?"), ("gpl-3.0", "gpl", r"GPL-?v?3(?:\.0)?(?:\+|-only|-or-later)?"),
    ("lgpl-2.1", "lgpl", r"LGPL-?v?2\.1(?:\+|-only|-or-later)?"), ("lgpl-3.0", "lgpl", r"LGPL-?v?3(?:\.0)?(?:\+|-only|-or-later)?"),
    ("agpl-3.0", "agpl", r"AGPL-?v?3(?:\.0)?(?:\+|-only|-or-later)?"), ("isc", "isc", r"ISC"), ("mpl-2.0", "mpl", r"MPL[- ]?v?2(?:\.0)?"),
    ("epl-2.0", "epl", r"EPL[- ]?v?2(?:\.0)?"), ("zlib", "zlib", r"zlib"), ("unlicense", "unlicense", r"Unlicense"),
    ("postgresql", "postgresql", r"PostgreSQL"), ("bsl-1.0", "bsl", r"BSL-1\.0"), ("cc0-1.0", "cc0", r"CC0(?:-1\.0)?"),
]


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str  # in lower case, with one blank for each gap
    pattern: str
    priority: int  # smaller wins where two rules match the same text
    confidence: float


def _with_gaps(pattern: str) -> str:
    """The pattern with its blanks matching any gap between words."""
    return re.sub(r" (\??)", lambda blank: GAP + blank[1], pattern.replace("[- ]", "(?:-| )"))


def signature_rules() -> list[Rule]:
    """All rules in order of priority."""
    notice = (r"(?:licensed|released|distributed|available|published|provided|(?:re)?use[ds]?) "
              r"(?:under|according to|subject to) (?:the )?(?:terms of )?(?:the )?")
    end = r"(?![\w-]|\.\d)"
    rules = []
    for label in dict.fromkeys(label for label, _, _ in LICENSES):
        tag, name = "SPDX-License-Identifier:", re.escape(label)
        # The first licence of an expression with its tag, or a later one by what stands before it on the line.
        rules.append(Rule(label, label, rf"(?:{tag}[ \t(]*{name}|{name}(?<={tag}[\w.+() \t-]{{1,200}}[ \t)](?:OR|AND)[ \t(]{{1,9}}{name}))"
                                        r"(?:\+|-only|-or-later|-with-[\w-]+)?(?![\w+-]|\.\d)", 0, 1.0))
    for label, keyword, text in TEXTS:
        rules.append(Rule(label, keyword, rf"\b(?:{_with_gaps(text)})(?!\w|\.\d)", 1, 0.95))
    for label, keyword, name in LICENSES:
        rules.append(Rule(label, keyword, rf"\b{_with_gaps(notice)}(?:{_with_gaps(name)}){end}", 1, 0.95))
        rules.append(Rule(label, keyword, rf"\b(?:{_with_gaps(name)}){end}", 2, 0.8))
    field = r"licen[cs]ed?[\"']?[ \t]{0,9}[:=][ \t]{0,9}[\"'(\[{]{0,3}"  # "License: X", license = "X", "license": ["X"
    for label, keyword, name in SHORT_NAMES:
        name = _with_gaps(name)
        rules.append(Rule(label, keyword, rf"\b(?:(?:{field}|{_with_gaps(notice)}){name}|{name}[- ]licen[cs]ed){end}", 1, 0.9))
    return sorted(rules, key=lambda r: r.priority)
