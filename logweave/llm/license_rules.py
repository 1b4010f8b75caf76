"""The license rules: one line per license, and the wordings in which licenses appear.

Every license gives one rule per wording, so the lists below make a few hundred
regular expressions. They run on texts with A-Z lower-cased and all of ``GAPS`` made
spaces, so a space, hyphen or slash in a wording stands for any run of those: line breaks,
comment marks and hyphens between words make no difference.
"""

from __future__ import annotations

import re
from typing import NamedTuple

#: White space, hyphens, and the marks that start lines of comments.
GAPS = "\t\n\x0b\f\r\x85\xa0\u2002\u2003\u2009\u202f\u2028\u2029\u3000-\u2010\u2011\u2012\u2013\u2014*/#;!%|<>'\""


class Rule(NamedTuple):
    label: str
    keyword: str
    """Text that every match contains, whatever its gaps; the expression runs only where it occurs."""
    pattern: str
    priority: int
    """1 for a name, 2 for a statement, 3 for an identifier, address or license text."""


# label | keyword | name as a regular expression | identifier in SPDX documents
LICENSES = r"""
gpl-3.0 | general public | gnu general public licen[sc]e,? ?(?:as published by the free software foundation,? ?)?(?:either )?(?:version|v)\.? ?3(?:\.0)? | gpl-3.0
gpl-2.0 | general public | gnu general public licen[sc]e,? ?(?:as published by the free software foundation,? ?)?(?:either )?(?:version|v)\.? ?2(?:\.0)? | gpl-2.0
gpl-1.0 | general public | gnu general public licen[sc]e,? ?(?:version|v)\.? ?1(?:\.0)? | gpl-1.0
lgpl-3.0 | lesser general | gnu lesser general public licen[sc]e,? ?(?:as published by the free software foundation,? ?)?(?:either )?(?:version|v)\.? ?3(?:\.0)? | lgpl-3.0
lgpl-2.1 | lesser general | gnu lesser general public licen[sc]e,? ?(?:as published by the free software foundation,? ?)?(?:either )?(?:version|v)\.? ?2\.1 | lgpl-2.1
lgpl-2.0 | library general | gnu library general public licen[sc]e,? ?(?:as published by the free software foundation,? ?)?(?:either )?(?:version|v)\.? ?2(?:\.0)? | lgpl-2.0
lgpl | lesser general | gnu lesser general public licen[sc]e | lgpl
agpl-3.0 | affero | gnu affero general public licen[sc]e,? ?(?:as published by the free software foundation,? ?)?(?:either )?(?:version|v)\.? ?3(?:\.0)? | agpl-3.0
agpl | affero | (?:gnu )?affero general public licen[sc]e | agpl
gfdl-1.3 | free documentation | gnu free documentation licen[sc]e,? ?(?:version|v)\.? ?1\.3 | gfdl-1.3
gfdl | free documentation | gnu free documentation licen[sc]e | gfdl
apache-2.0 | apache | apache (?:software )?licen[sc]e,? ?(?:version|v)?\.? ?2(?:\.0)? | apache-2.0
apache-1.1 | apache | apache (?:software )?licen[sc]e,? ?(?:version|v)?\.? ?1\.1 | apache-1.1
mit | mit licen | (?:mit|expat) licen[sc]e | mit
mit-0 | mit no attribution | mit no attribution(?: licen[sc]e)? | mit-0
x11 | x11 | x11 licen[sc]e | x11
isc | isc licen | isc licen[sc]e | isc
bsd-4-clause | bsd | (?:bsd 4-clause|4-clause bsd|original bsd)(?: licen[sc]e)? | bsd-4-clause
bsd-3-clause | bsd | (?:bsd 3-clause|3-clause bsd|new bsd|modified bsd)(?: licen[sc]e)? | bsd-3-clause
bsd-2-clause | bsd | (?:bsd 2-clause|2-clause bsd|simplified bsd|freebsd)(?: licen[sc]e)? | bsd-2-clause
0bsd | bsd | (?:zero-clause bsd|bsd zero clause|0-clause bsd)(?: licen[sc]e)? | 0bsd
bsd | bsd | (?:berkeley|bsd)(?:-style| style)? licen[sc]e | bsd
mpl-2.0 | mozilla | mozilla public licen[sc]e,? ?(?:version|v)?\.? ?2(?:\.0)? | mpl-2.0
mpl-1.1 | mozilla | mozilla public licen[sc]e,? ?(?:version|v)?\.? ?1\.1 | mpl-1.1
mpl | mozilla | mozilla public licen[sc]e | mpl
epl-2.0 | eclipse | eclipse public licen[sc]e,? ?(?:-|version|v)?\.? ?2(?:\.0)? | epl-2.0
epl-1.0 | eclipse | eclipse public licen[sc]e,? ?(?:-|version|v)?\.? ?1(?:\.0)? | epl-1.0
edl-1.0 | eclipse | eclipse distribution licen[sc]e | edl-1.0
cddl-1.1 | common development | common development and distribution licen[sc]e,? ?(?:version|v)?\.? ?1\.1 | cddl-1.1
cddl-1.0 | common development | common development and distribution licen[sc]e | cddl-1.0
cpl-1.0 | common public | common public licen[sc]e | cpl-1.0
ipl-1.0 | ibm public | ibm public licen[sc]e | ipl-1.0
eupl-1.2 | european union | european union public licen[sc]e,? ?(?:version|v)?\.? ?1\.2 | eupl-1.2
eupl | european union | european union public licen[sc]e | eupl
artistic-2.0 | artistic | artistic licen[sc]e,? ?(?:version|v)?\.? ?2(?:\.0)? | artistic-2.0
artistic-1.0 | artistic | artistic licen[sc]e | artistic-1.0
bsl-1.0 | boost | boost software licen[sc]e | bsl-1.0
busl-1.1 | business source | business source licen[sc]e | busl-1.1
elastic-2.0 | elastic | elastic licen[sc]e,? ?(?:version|v)?\.? ?2(?:\.0)? | elastic-2.0
sspl-1.0 | server side | server side public licen[sc]e | sspl-1.0
unlicense | unlicen | the unlicen[sc]e | unlicense
wtfpl | what the fuck | do what the fuck you want to public licen[sc]e | wtfpl
zlib | zlib | zlib(?:/libpng)? licen[sc]e | zlib
libpng | libpng | libpng licen[sc]e | libpng
python-2.0 | python | python (?:software foundation )?licen[sc]e | python-2.0
php-3.01 | php | php licen[sc]e | php-3.01
ruby | ruby | ruby licen[sc]e | ruby
postgresql | postgresql | postgresql licen[sc]e | postgresql
openssl | openssl | openssl licen[sc]e | openssl
curl | curl | curl licen[sc]e | curl
ncsa | ncsa | (?:university of illinois/)?ncsa open source licen[sc]e | ncsa
w3c | w3c | w3c software (?:notice and )?licen[sc]e | w3c
ofl-1.1 | open font | (?:sil )?open font licen[sc]e | ofl-1.1
upl-1.0 | universal permissive | universal permissive licen[sc]e | upl-1.0
ms-pl | microsoft public | microsoft public licen[sc]e | ms-pl
ms-rl | microsoft reciprocal | microsoft reciprocal licen[sc]e | ms-rl
osl-3.0 | open software | open software licen[sc]e | osl-3.0
afl-3.0 | academic free | academic free licen[sc]e | afl-3.0
qpl-1.0 | q public | q public licen[sc]e | qpl-1.0
vim | vim licen | vim licen[sc]e | vim
odbl-1.0 | open database | open (?:data commons open )?database licen[sc]e | odbl-1.0
odc-by-1.0 | open data commons | open data commons attribution licen[sc]e | odc-by-1.0
pddl-1.0 | public domain dedication | public domain dedication and licen[sc]e | pddl-1.0
cc0-1.0 | cc0 | (?:creative commons )?cc0(?: 1\.0)?(?: universal)? | cc0-1.0
cc-by-nc-nd | cc by-nc-nd | cc by-nc-nd(?: [1-4]\.[05])? | cc-by-nc-nd-4.0
cc-by-nc-sa | cc by-nc-sa | cc by-nc-sa(?: [1-4]\.[05])? | cc-by-nc-sa-4.0
cc-by-nc | cc by-nc | cc by-nc(?: [1-4]\.[05])? | cc-by-nc-4.0
cc-by-nd | cc by-nd | cc by-nd(?: [1-4]\.[05])? | cc-by-nd-4.0
cc-by-sa | cc by-sa | cc by-sa(?: [1-4]\.[05])? | cc-by-sa-4.0
cc-by | cc by | cc by(?: [1-4]\.[05])? | cc-by-4.0
cc-by-nc-sa | creative commons | creative commons attribution-non-?commercial-share-?alike | cc-by-nc-sa-3.0
cc-by-nc-nd | creative commons | creative commons attribution-non-?commercial-noderiv(?:ative)?s | cc-by-nc-nd-3.0
cc-by-nc | creative commons | creative commons attribution-non-?commercial | cc-by-nc-3.0
cc-by-sa | creative commons | creative commons attribution-share-?alike | cc-by-sa-3.0
cc-by | creative commons | creative commons attribution | cc-by-3.0
"""

# label | keyword | address, or a sentence that only this license has
SIGNATURES = r"""
gpl | gnu.org | gnu\.org/(?:licenses|copyleft)/(?:old-licenses/)?gpl
lgpl | gnu.org | gnu\.org/(?:licenses|copyleft)/(?:old-licenses/)?lgpl
agpl | gnu.org | gnu\.org/licenses/agpl
gfdl | gnu.org | gnu\.org/(?:licenses|copyleft)/fdl
apache-2.0 | apache.org | apache\.org/licenses/license-2\.0
mit | opensource.org | opensource\.org/licen[sc]es?/mit
bsd-3-clause | opensource.org | opensource\.org/licen[sc]es?/bsd-3-clause
bsd-2-clause | opensource.org | opensource\.org/licen[sc]es?/bsd-2-clause
isc | opensource.org | opensource\.org/licen[sc]es?/isc
mpl-2.0 | mozilla.org | mozilla\.org/(?:en-us/)?mpl/2\.0
epl-2.0 | eclipse.org | eclipse\.org/(?:legal|org/documents)/epl-(?:v20|2\.0)
bsl-1.0 | boost.org | boost\.org/license_1_0
unlicense | unlicense.org | unlicense\.org
cc0-1.0 | creativecommons.org | creativecommons\.org/publicdomain/zero
cc-by | creativecommons.org | creativecommons\.org/licenses/by(?!-n|-s)
cc-by-sa | creativecommons.org | creativecommons\.org/licenses/by-sa
cc-by-nc | creativecommons.org | creativecommons\.org/licenses/by-nc(?!-n|-s)
cc-by-nd | creativecommons.org | creativecommons\.org/licenses/by-nd
cc-by-nc-sa | creativecommons.org | creativecommons\.org/licenses/by-nc-sa
cc-by-nc-nd | creativecommons.org | creativecommons\.org/licenses/by-nc-nd
gpl | free software foundation | you can redistribute it and/or modify\s+it under the terms of the gnu general public
gpl | general public | see the\s+gnu general public license for more details
mit | free of charge | permission is hereby granted, free of charge, to any person obtaining a copy
mit | notice shall be included | permission notice shall be included in all copies or substantial portions
isc | with or without fee | permission to use, copy, modify, and/?(?:or)? distribute this software for any purpose with or without fee
bsd | source and binary | redistribution and use in source and binary forms, with or without modification
bsd-3-clause | endorse or promote | may be used to endorse or promote products derived from this software
apache-2.0 | compliance with the license | you may not use this file except in compliance with the license
mpl-2.0 | source code form | this source code form is subject to the terms of the mozilla public license
zlib | altered source | altered source versions must be plainly marked as such
unlicense | public domain | free and unencumbered software released into the public domain
public-domain | public domain | (?:released|placed|dedicated) (?:in|to|into) the public domain
gpl-3.0 | gpl | gpl,? ?(?:version|v)\.? ?3(?:\.0)?
gpl-2.0 | gpl | gpl,? ?(?:version|v)\.? ?2(?:\.0)?
lgpl-3.0 | lgpl | lgpl,? ?(?:version|v)\.? ?3(?:\.0)?
lgpl-2.1 | lgpl | lgpl,? ?(?:version|v)\.? ?2\.1
agpl-3.0 | agpl | agpl,? ?(?:version|v)\.? ?3(?:\.0)?
all-rights-reserved | all rights | all rights reserved
proprietary | proprietary | proprietary and confidential
"""

# What stands between "SPDX-License-Identifier:" and one of its licenses: brackets and up to five
# others with "or", "and" or "with". They are written out, as Java's look-behind takes no repeated groups.
_BEFORE = (r"spdx\x20license\x20identifier:" + r"(?:[a-z0-9.+()\x20]{1,28}\x20(?:or|and|with)\x20)?" * 5
           + r"[(\x20]{0,4}")
_EDGE = r"(?<![0-9a-z])(?:{})(?![0-9a-z])"


def _fields(table: str) -> list[list[str]]:
    return [[x.strip() for x in line.split(" | ")] for line in table.strip().splitlines()]


def _any_gaps(pattern: str) -> str:
    """The expression with every gap between words matching any run of spaces."""
    parts = re.split(r"(\[[^\]]*\]|\(\?<?[:!=])", pattern)
    return "".join(part if k % 2 else re.sub(r"(?:\\s\+|[ /-])(\??)", lambda m: " *" if m[1] else " +", part)
                   for k, part in enumerate(parts))


def rules() -> list[Rule]:
    """All rules, the most specific wordings with the highest priority."""
    out = []
    for label, keyword, name, spdx in _fields(LICENSES):
        mark = spdx.replace(".", r"\.")
        mark_there = mark.replace("-", r"\x20")
        out += [
            Rule(label, keyword, _EDGE.format(name), 1),
            Rule(label, keyword, _EDGE.format(
                r"(?:licen[sc]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?"
                rf"(?:the )?(?:{name})"), 2),
            Rule(label, "spdx-license-identifier", _EDGE.format(
                rf"{mark}(?:-only|-or-later)?(?<={_BEFORE}{mark_there}(?:\x20only|\x20or\x20later)?)"), 3),
        ]
    out += [Rule(label, keyword, _EDGE.format(text), 3) for label, keyword, text in _fields(SIGNATURES)]
    return [rule._replace(pattern=_any_gaps(rule.pattern)) for rule in out]
