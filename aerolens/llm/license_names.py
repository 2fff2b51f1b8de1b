"""Names of licences as notices write them, and the phrases around them.

All patterns are for plain text: lower case, no punctuation, single spaces.
"""

from __future__ import annotations

import re

_OR_LATER = r"(?: or(?: at your option)?(?: any)? (?:later|newer|greater)(?: versions?)?)"
_VERSION = r"(?: as published by the free software foundation)?(?: inc)?(?: either)?(?: version| v)? ?v?"


def _gnu() -> list[tuple[str, str]]:
    out = []
    for short, middle, versions in (
        ("AGPL", "affero ", ("3.0", "1.0")), ("LGPL", "(?:lesser |library )", ("3.0", "2.1", "2.0")), ("GPL", "", ("3.0", "2.0", "1.0")),
    ):
        name = rf"(?:gnu )?(?:{middle}general public licen[sc]e|{short.lower()})(?: {short.lower()})?(?: licen[sc]e)?"
        for version in versions:
            whole, part = version.split(".")
            number = f"{whole}(?: 0)?" if part == "0" else f"{whole} {part}"
            exact = rf"{name}{_VERSION}{number}(?: of the licen[sc]e)?(?: only)?"
            out += [(f"{short}-{version}-or-later", exact + _OR_LATER), (f"{short}-{version}", exact + r"(?! \d)")]
        out.append((short, name))
    return out


def _creative_commons() -> list[tuple[str, str]]:
    parts = {"NC": "non ?commercial", "SA": "share ?alike", "ND": "no ?deriv(?:ative)?s?(?: works)?"}
    out = []
    for terms in (("NC", "SA"), ("NC", "ND"), ("NC",), ("SA",), ("ND",), ()):
        short = " ".join(["cc", "by", *map(str.lower, terms)])
        long = " ".join(["(?:creative commons|cc) attribution", *(parts[t] for t in terms)])
        for version in ("4.0", "3.0", "2.5", "2.0", "1.0", ""):
            number = " (?:version |v ?)?" + version.replace(".", " ") if version else ""
            out.append((
                "-".join(["CC-BY", *terms, *([version] if version else [])]),
                rf"(?:{long}(?: licen[sc]e)?|(?:creative commons )?{short}){number}(?: international| unported| generic)?",
            ))
    return out


#: Licence, and a pattern of its name. The first that fits counts, so exact
#: names stand before general ones; a licence without a version is reported
#: when a notice gives none.
NAMES = (
    *_gnu(),
    *_creative_commons(),
    ("CC0-1.0", r"(?:(?:creative commons )?cc0|(?:cc|creative commons) zero)(?: (?:version |v ?)?1 0)?(?: universal)?(?: public domain dedication)?"),
    ("Apache-2.0", r"(?:apache(?: software)?(?: licen[sc]e)?|asl)(?: version| v)? ?v?2(?: 0)?"),
    ("Apache-1.1", r"apache(?: software)?(?: licen[sc]e)?(?: version| v)? ?v?1 1"),
    ("Apache", r"apache(?: software)? licen[sc]e"),
    ("MIT-0", r"mit (?:0|no attribution)"),
    ("MIT", r"(?:mit(?: x11| expat)?|expat|x11 mit)"),
    ("BSD-4-Clause", r"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|(?:original|old) bsd)"),
    ("BSD-3-Clause", r"(?:bsd (?:3|three)(?: clause)?|(?:3|three) clause bsd|(?:new|modified|revised) bsd)"),
    ("BSD-2-Clause", r"(?:bsd (?:2|two)(?: clause)?|(?:2|two) clause bsd|(?:simplified|freebsd) bsd|freebsd)"),
    ("0BSD", r"(?:0bsd|bsd (?:0|zero) clause|(?:0|zero) clause bsd)"),
    ("BSD", r"bsd(?: style)?"),
    ("MPL-2.0", r"(?:mozilla public licen[sc]e|mpl)(?: version| v)? ?v?2(?: 0)?"),
    ("MPL-1.1", r"(?:mozilla public licen[sc]e|mpl)(?: version| v)? ?v?1 1"),
    ("MPL", r"(?:mozilla public licen[sc]e|mpl)"),
    ("EPL-2.0", r"(?:eclipse public licen[sc]e|epl)(?: version| v)? ?v?2(?: 0)?"),
    ("EPL-1.0", r"(?:eclipse public licen[sc]e|epl)(?: version| v)? ?v?1(?: 0)?"),
    ("BSL-1.0", r"(?:boost software licen[sc]e|bsl)(?: version| v)? ?v?1(?: 0)?"),
    ("Artistic-2.0", r"artistic(?: licen[sc]e)?(?: version| v)? ?v?2(?: 0)?"),
    ("ISC", r"isc"),
    ("Unlicense", r"unlicen[sc]e"),
    ("WTFPL", r"(?:wtfpl|do what the fuck you want to public licen[sc]e)"),
    ("Zlib", r"zlib(?: libpng)?"),
)

#: Licence, and a phrase that only its full text or standard notice holds.
PHRASES = (
    ("GPL-2.0", r"gnu general public licen[sc]e version 2 june 1991"),
    ("GPL-3.0", r"gnu general public licen[sc]e version 3 29 june 2007"),
    ("LGPL-2.0", r"gnu library general public licen[sc]e version 2 june 1991"),
    ("LGPL-2.1", r"gnu lesser general public licen[sc]e version 2 1 february 1999"),
    ("LGPL-3.0", r"gnu lesser general public licen[sc]e version 3 29 june 2007"),
    ("AGPL-3.0", r"gnu affero general public licen[sc]e version 3 19 november 2007"),
    ("Apache-2.0", r"apache licen[sc]e version 2 0 january 2004"),
    ("MPL-2.0", r"mozilla public licen[sc]e version 2 0 1 definitions"),
    ("CC0-1.0", r"cc0 1 0 universal (?:creative commons corporation|statement of purpose)"),
    ("CC0-1.0", r"waived all copyright and related or neighbou?ring rights to"),
    ("Unlicense", r"this is free and unencumbered software released into the public domain"),
)

_NAME = "(?:" + "|".join(f"({pattern})" for _, pattern in NAMES) + r")(?P<full> (?:public )?licen[sc]es?)?(?![^ ])"
_VERB = r"licen[sc]ed|relicen[sc]ed|released|distributed|redistributed|available|published|provided|offered|shared"
_TERMS = r"(?:either (?:of )?|both )?(?:(?:the|an?) )?(?:(?:terms|conditions)(?: and conditions)? of )?(?:(?:the|an?) )?(?:(?:permissive|standard|open source|free) )?"
_LEAD = rf"(?:(?:(?P<verb>{_VERB}) )?under|(?:covered|governed) by|subject to) {_TERMS}|(?P<tag>spdx licen[sc]e identifier )|(?P<label>licen[sc]e )"

#: Names that also mean something else, unless "licensed" or "license" is near.
AMBIGUOUS = frozenset({"MIT", "ISC", "BSD", "BSD-2-Clause"})
#: A notice: what leads to a name, and the name.
NOTICE = re.compile(rf"(?<![^ ])(?:{_LEAD}){_NAME}".encode())
#: A further name in the same notice.
FURTHER = re.compile(rf" (?P<word>(?:and|or|and or) )?(?:the )?{_NAME}".encode())
#: Words that turn a notice into its opposite.
DENIED = re.compile(rb"(?<![^ ])(?:not|never|no longer|isn t|aren t|wasn t)(?: be| been| yet)?(?: \w+)? $")
PHRASE = re.compile(("(?<![^ ])(?:" + "|".join(f"({pattern})" for _, pattern in PHRASES) + ")(?![^ ])").encode())
#: Ends the third condition of the BSD licences, after the name of the holder.
ENDORSE = re.compile(rb"used to endorse or promote products derived from this software without (?:specific )?(?:prior )?written permission")
