"""Signatures of software and content licenses.

Patterns are matched against a text's words (lower case, single spaces, dots and
hyphens gone), always at word ends: "Apache-2.0" reads ``apache 2 0``.  ``V`` stands
for an optional "version" or "v" before a number.  Each line gives a label, a word
that must occur in the text before the pattern is tried, and the pattern.
"""

from __future__ import annotations

from typing import NamedTuple

# Where hits overlap, the lower number wins.
EXACT, NAMED, GENERIC = 1, 2, 3
CONFIDENCE = {EXACT: 1.0, NAMED: 0.8, GENERIC: 0.5}


class Rule(NamedTuple):
    label: str
    priority: int
    keyword: str
    pattern: str
    phrase: bool = False


# Fixed phrases that are reported wherever they stand.
PHRASES = """
gpl | gnu | gnu general public license
apache | apache | apache license
cc-by | cc | cc by
mit | mit | mit license
"""

# Titles with a version, and sentences that only one license has.
EXACT_RULES = """
gpl-1.0 | gnu | gnu (?:general public license|gpl) V1(?: 0)?
gpl-2.0 | gnu | gnu (?:general public license|gpl) V2(?: 0)?
gpl-3.0 | gnu | gnu (?:general public license|gpl) V3(?: 0)?
gpl-2.0 | gplv2 | gplv2(?: 0)?
gpl-3.0 | gplv3 | gplv3(?: 0)?
lgpl-2.0 | library | gnu library (?:general )?public license(?: V2(?: 0)?)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public license V2 1
lgpl-3.0 | lesser | (?:gnu )?lesser general public license V3(?: 0)?
agpl-3.0 | affero | (?:gnu )?affero general public license(?: V3(?: 0)?)?
agpl-3.0 | agplv3 | agplv3
gfdl-1.2 | documentation | (?:gnu )?free documentation license V1 2
gfdl-1.3 | documentation | (?:gnu )?free documentation license V1 3
apache-1.0 | apache | apache (?:software )?licen[sc]e V1 0
apache-1.1 | apache | apache (?:software )?licen[sc]e V1 1
apache-2.0 | apache | apache (?:software )?licen[sc]e V2(?: 0)?
apache-2.0 | unless | unless required by applicable law or agreed to in writing software distributed under the license
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy
mit-0 | attribution | mit no attribution(?: license)?
isc | permission | permission to use copy modify and or distribute this software for any purpose with or without fee
0bsd | bsd | (?:bsd zero clause|zero clause bsd)(?: license)?
bsd-1-clause | bsd | bsd 1 clause(?: license)?
bsd-2-clause | bsd | (?:bsd 2 clause|simplified bsd|2 clause bsd)(?: license)?
bsd-3-clause | bsd | (?:bsd 3 clause|new bsd|modified bsd|revised bsd|3 clause bsd)(?: license)?
bsd-3-clause | endorse | neither the name of .{1,120}? may be used to endorse or promote products
bsd-4-clause | bsd | (?:bsd 4 clause|original bsd|4 clause bsd)(?: license)?
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
mpl-1.0 | mozilla | mozilla public license V1 0
mpl-1.1 | mozilla | mozilla public license V1 1
mpl-2.0 | mozilla | mozilla public license V2 0
epl-1.0 | eclipse | eclipse public license V1 0
epl-2.0 | eclipse | eclipse public license V2 0
cddl-1.0 | distribution | common development and distribution license V1 0
cddl-1.0 | cddl | cddl V1 0
cddl-1.1 | distribution | common development and distribution license V1 1
cddl-1.1 | cddl | cddl V1 1
cpl-1.0 | common | common public license V1 0
eupl-1.1 | european | european union public licen[sc]e V1 1
eupl-1.1 | eupl | eupl V1 1
eupl-1.2 | european | european union public licen[sc]e V1 2
eupl-1.2 | eupl | eupl V1 2
cecill-2.1 | cecill | cecill V2 1
artistic-1.0 | artistic | artistic license V1 0
artistic-2.0 | artistic | artistic license V2 0
osl-3.0 | open | open software license V3 0
afl-3.0 | academic | academic free license V3 0
ofl-1.1 | font | (?:sil )?open font license V1 1
bsl-1.0 | boost | boost software license(?: V1 0)?
busl-1.1 | business | business source license(?: V1 1)?
sspl-1.0 | server | server side public license(?: V1)?
elastic-2.0 | elastic | elastic license V2(?: 0)?
ms-pl | microsoft | microsoft public license(?: ms pl)?
ms-rl | microsoft | microsoft reciprocal license(?: ms rl)?
python-2.0 | python | python software foundation license(?: V2)?
php-3.01 | php | php license V3 01
zpl-2.1 | zope | zope public license V2 1
lppl-1.3c | latex | latex project public license V1 3c?
w3c | w3c | w3c software (?:notice and|and notice) license
unlicense | unlicense | (?:the )?unlicense
unlicense | unencumbered | free and unencumbered software released into the public domain
wtfpl | want | do what the fuck you want to public license
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc-by-1.0 | cc | cc by V1 0
cc-by-2.0 | cc | cc by V2 0
cc-by-2.5 | cc | cc by V2 5
cc-by-3.0 | cc | cc by V3 0
cc-by-4.0 | cc | cc by V4 0
cc-by-sa-3.0 | cc | cc by sa V3 0
cc-by-sa-4.0 | cc | cc by sa V4 0
cc-by-nc-3.0 | cc | cc by nc V3 0
cc-by-nc-4.0 | cc | cc by nc V4 0
cc-by-nd-3.0 | cc | cc by nd V3 0
cc-by-nd-4.0 | cc | cc by nd V4 0
cc-by-nc-sa-3.0 | cc | cc by nc sa V3 0
cc-by-nc-sa-4.0 | cc | cc by nc sa V4 0
cc-by-nc-nd-3.0 | cc | cc by nc nd V3 0
cc-by-nc-nd-4.0 | cc | cc by nc nd V4 0
cc-by-4.0 | creative | creative commons attribution V4 0(?: international)?
cc-by-sa-4.0 | creative | creative commons attribution share ?alike V4 0(?: international)?
cc-by-nc-4.0 | creative | creative commons attribution non ?commercial V4 0(?: international)?
cc-by-nd-4.0 | creative | creative commons attribution no ?deriv(?:ative)?s V4 0(?: international)?
odbl-1.0 | database | open database license(?: V1 0)?
odc-by-1.0 | data | open data commons attribution license(?: V1 0)?
pddl-1.0 | dedication | (?:open data commons )?public domain dedication and license
ogl-3.0 | government | open government licen[sc]e(?: V3 0)
ogl-2.0 | government | open government licen[sc]e(?: V2 0)
openrail | openrail | (?:creative ml |bigscience )?openrail(?: m)?(?: license)?
all-rights-reserved | reserved | all rights reserved
"""

# Names without a version.
NAMED_RULES = """
gpl | gnu | gnu (?:gpl|public licen[sc]e|general public licen[sc]e)
gpl | gpl | gpl(?: licen[sc]ed?)?
lgpl | lesser | (?:gnu )?lesser general public licen[sc]e
lgpl | lgpl | lgpl(?: licen[sc]ed?)?
agpl | agpl | agpl(?: licen[sc]ed?)?
gfdl | documentation | (?:gnu )?free documentation licen[sc]e
apache | apache | apache (?:software )?licen[sc]ed?
apache | asl | asl 2 0
mit | mit | mit licen[sc]ed?
mit | expat | expat licen[sc]ed?
mit | x11 | x11 licen[sc]ed?
isc | isc | isc licen[sc]ed?
bsd | bsd | bsd (?:style )?licen[sc]ed?
mpl | mozilla | mozilla public licen[sc]e
epl | eclipse | eclipse public licen[sc]e
cddl | distribution | common development and distribution licen[sc]e
ipl | ibm | ibm public licen[sc]e
eupl | european | european union public licen[sc]e
cecill | cecill | cecill(?: b| c)?(?: licen[sc]e)?
artistic | artistic | (?:clarified |perl )?artistic licen[sc]e
osl | open | open software licen[sc]e
afl | academic | academic free licen[sc]e
ofl | font | (?:sil )?open font licen[sc]e
zlib | zlib | zlib(?: libpng)? licen[sc]e
libpng | libpng | libpng licen[sc]e
openssl | openssl | openssl licen[sc]e
curl | curl | curl licen[sc]e
ncsa | illinois | university of illinois(?: ncsa)? open source licen[sc]e
postgresql | postgresql | postgresql licen[sc]e
php | php | php licen[sc]e
ruby | ruby | ruby licen[sc]e
python | python | python(?: software foundation)? licen[sc]e
vim | vim | vim licen[sc]e
tcl | tcl | tcl tk licen[sc]e
beerware | beerware | beerware(?: licen[sc]e)?
json | json | json licen[sc]e
upl | universal | universal permissive licen[sc]e
unicode | unicode | unicode licen[sc]e(?: agreement)?
elastic | elastic | elastic licen[sc]e
sspl | sspl | sspl
cc-by | creative | creative commons attribution(?: licen[sc]e)?
cc-by-sa | creative | creative commons attribution share ?alike(?: licen[sc]e)?
cc-by-nc | creative | creative commons attribution non ?commercial(?: licen[sc]e)?
cc-by-nd | creative | creative commons attribution no ?deriv(?:ative)?s(?: licen[sc]e)?
cc-by-sa | cc | cc by sa
cc-by-nc | cc | cc by nc
cc-by-nd | cc | cc by nd
cc-by-nc-sa | cc | cc by nc sa
cc-by-nc-nd | cc | cc by nc nd
ogl | government | open government licen[sc]e
public-domain | domain | (?:released |placed |dedicated )?(?:in|into|to|in to) the public domain
llama | llama | llama (?:[23] )?community licen[sc]e
"""

# Signs of a license that they don't name.
GENERIC_RULES = """
creative-commons | creative | creative commons(?: licen[sc]ed?)?
proprietary | proprietary | proprietary (?:and confidential|licen[sc]e|software)
copyright-notice | copyright | copyright (?:c )?(?:19|20)[0-9]{2}
open-source | source | open source licen[sc]ed?
end-user-agreement | user | end user licen[sc]e agreement
permission-required | permission | (?:without|with) (?:the )?(?:prior )?written permission
no-commercial-use | commercial | (?:not for|no|non) commercial use
other-license | licensed | licensed under (?:the )?(?:terms of )?(?:the )?[^ ]+
other-license | license | (?:see|read) (?:the )?license(?: file)? for details
"""


def _read(table: str, priority: int, phrase: bool = False) -> list[Rule]:
    rows = [[cell.strip() for cell in line.split(" | ")] for line in table.strip().splitlines()]
    return [Rule(label, priority, word, pattern.replace("V", "(?:version |v)?"), phrase) for label, word, pattern in rows]


def license_rules() -> list[Rule]:
    """All signatures in order; each label with a version also gives its SPDX tag and its short name after "under"."""
    named = [*_read(PHRASES, NAMED, phrase=True), *_read(EXACT_RULES, EXACT), *_read(NAMED_RULES, NAMED)]
    labels = dict.fromkeys(r.label for r in named)
    words = {label: label.replace("-", " ").replace(".", " ") for label in labels}
    tags = [Rule(x, EXACT, "spdx", f"spdx license identifier {w}(?: only| or later)?") for x, w in words.items()]
    short = [Rule(x, EXACT, w.split(" ")[0], f"licen[sc]ed? (?:under |as )?(?:the )?{w}") for x, w in words.items()]
    return [*named, *tags, *short, *_read(GENERIC_RULES, GENERIC)]
