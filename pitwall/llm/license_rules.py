"""Signature rules for license mentions in text.

Patterns see lower-case words with one space between them: letters and digits, everything else in
ASCII having become a space, so that "Apache License, Version 2.0" reads "apache license version 2 0".
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """One pattern. It is only tried on texts with one of its keywords, which every match holds.

    Of two detections, one inside the other, the one with the lower priority is suppressed.
    ``general`` rules name a family of licenses; they compete with none and always stay.
    """

    label: str
    keywords: frozenset[str]
    pattern: str
    priority: int
    score: float
    general: bool = False


# Family names, which say nothing about the version.
FAMILIES = """
gpl     gnu     gnu general public license
apache  apache  apache license
cc-by   cc      cc by
mit     mit     mit license
"""

# SPDX id, keywords (any of them), and the ways to write the name.
NAMES = r"""
0BSD               bsd,0bsd            (?:zero clause|0 clause|free public) bsd(?: license)?|0bsd
AFL-3.0            academic,afl        academic free license(?: version| v)? v?3(?: 0)?|afl v?3(?: 0)?
Apache-1.0         apache              apache(?: software)? license(?: version)? v?1 0|apache 1 0
Apache-1.1         apache              apache(?: software)? license(?: version)? v?1 1|apache 1 1
Apache-2.0         apache,asl          apache(?: software)?(?: license)?(?: version| v)? v?2(?: 0)?(?: license)?|asl 2 0
APSL-2.0           apple,apsl          apple public source license(?: version)? 2 0|apsl 2 0
Artistic-1.0       artistic            artistic license(?: version)? 1 0
Artistic-2.0       artistic            artistic license(?: version)? v?2(?: 0)?
Beerware           beer,beerware       (?:the )?beer ?ware license
BlueOak-1.0.0      blue                blue oak model license(?: 1 0 0)?
BSD-2-Clause       bsd,freebsd         (?:simplified|2 clause|two clause) bsd(?: license)?|bsd 2 clause(?: license)?|freebsd license
BSD-3-Clause       bsd                 (?:new|modified|revised|3 clause|three clause) bsd(?: license)?|bsd 3 clause(?: license)?
BSD-4-Clause       bsd                 (?:original|old|4 clause|four clause) bsd(?: license)?|bsd 4 clause(?: license)?
BSL-1.0            boost               boost software license(?: version)?(?: 1 0)?
BUSL-1.1           business            business source license(?: version)?(?: 1 1)?
CAL-1.0            cryptographic       cryptographic autonomy license(?: version)?(?: 1 0)?
CC0-1.0            cc0,zero            cc0(?: 1 0)?(?: universal)?|creative commons zero(?: v?1 0)?(?: universal)?
CDDL-1.0           cddl,distribution   common development and distribution license(?: version)?(?: 1 0)?|cddl(?: 1 0)?
CDDL-1.1           cddl,distribution   common development and distribution license(?: version)? 1 1|cddl 1 1
CDLA-Permissive-2.0  cdla,community    community data license agreement permissive(?: version)? 2 0|cdla permissive 2 0
CECILL-2.1         cecill              cecill(?: free software license agreement)?(?: version)? v?2 1
CECILL-B           cecill              cecill b(?: free software license agreement)?
CECILL-C           cecill              cecill c(?: free software license agreement)?
CPAL-1.0           attribution,cpal    common public attribution license(?: version)?(?: 1 0)?|cpal 1 0
CPL-1.0            common,cpl          common public license(?: version)?(?: 1 0)?|cpl 1 0
curl               curl                curl license
ECL-2.0            educational         educational community license(?: version)?(?: 2 0)?
EFL-2.0            eiffel              eiffel forum license(?: version)?(?: 2 0)?
Elastic-2.0        elastic             elastic license(?: version)? v?2(?: 0)?
EPL-1.0            eclipse,epl         eclipse public license(?: version)?(?: v)? v?1(?: 0)?|epl v?1(?: 0)?
EPL-2.0            eclipse,epl         eclipse public license(?: version)?(?: v)? v?2(?: 0)?|epl v?2(?: 0)?
EUPL-1.1           european,eupl       european union public licen[cs]e(?: version)?(?: v)? ?v?1 1|eupl v?1 1
EUPL-1.2           european,eupl       european union public licen[cs]e(?: version)?(?: v)? ?v?1 2|eupl v?1 2
FTL                freetype            freetype(?: project)? license
HPND               historical          historical permission notice and disclaimer
ICU                icu                 icu license
IJG                jpeg                independent jpeg group license
IPL-1.0            ibm                 ibm public license(?: version)?(?: 1 0)?
ISC                isc                 isc license|isc licensed
JSON               json                json license
LAL-1.3            free                free art license(?: version)?(?: 1 3)?
LPPL-1.3c          latex,lppl          latex project public license(?: version)?(?: 1 3c?)?|lppl(?: 1 3c?)?
LPL-1.02           lucent              lucent public license(?: version)?(?: 1 02)?
MirOS              miros               miros licen[cs]e
MIT                mit,expat           (?:mit|expat) licen[cs]e
MIT-0              mit                 mit no attribution(?: license)?|mit 0
MPL-1.0            mozilla,mpl         mozilla public license(?: version)?(?: v)? ?v?1 0|mpl v?1 0
MPL-1.1            mozilla,mpl         mozilla public license(?: version)?(?: v)? ?v?1 1|mpl v?1 1
MPL-2.0            mozilla,mpl         mozilla public license(?: version)?(?: v)? ?v?2(?: 0)?|mpl v?2(?: 0)?
MS-PL              microsoft,ms        microsoft public license|ms pl
MS-RL              microsoft,ms        microsoft reciprocal license|ms rl
MulanPSL-2.0       mulan               mulan permissive software license(?: version| v)? ?v?2|mulan psl v?2
NASA-1.3           nasa                nasa open source agreement(?: version)?(?: 1 3)?
NCSA               ncsa                university of illinois ncsa open source license|ncsa license
NPL-1.1            netscape            netscape public license(?: version)?(?: 1 1)?
ODbL-1.0           database,odbl       open (?:data commons open )?database license(?: version| v)?(?: v?1 0)?|odbl(?: v?1 0)?
ODC-By-1.0         commons,odc         open data commons attribution license(?: version| v)?(?: v?1 0)?|odc by(?: 1 0)?
OFL-1.1            ofl,font            (?:sil )?open font license(?: version| v)?(?: v?1 1)?|sil ofl(?: 1 1)?
OGL-UK-3.0         government          open government licen[cs]e(?: version)?(?: v)?(?: ?v?3(?: 0)?)?
OLDAP-2.8          openldap            openldap public license(?: version)?(?: 2 8)?
OpenSSL            openssl             openssl license
OPL-1.0            publication         open publication license(?: version| v)?(?: v?1 0)?
OSL-3.0            open,osl            open software license(?: version| v)?(?: v?3 0)?|osl 3 0
PDDL-1.0           pddl,dedication     (?:open data commons )?public domain dedication and licen[cs]e|pddl(?: 1 0)?
PHP-3.01           php                 php license(?: version| v)?(?: v?3(?: 01?)?)?
PostgreSQL         postgresql          postgresql licen[cs]e
PSF-2.0            python,psf          python software foundation license(?: version)?(?: 2)?|psf license(?: agreement)?
QPL-1.0            public,qpl          q public license(?: version)?(?: 1 0)?|qpl 1 0
RPL-1.5            reciprocal          reciprocal public license(?: version)?(?: 1 5)?
Ruby               ruby                ruby license
SISSL              standards           sun industry standards source license
Sleepycat          sleepycat           sleepycat license
SPL-1.0            sun                 sun public license(?: version| v)?(?: 1 0)?
SSPL-1.0           server,sspl         server side public license(?: version)?(?: v?1)?|sspl(?: v?1)?
Unicode-3.0        unicode             unicode license(?: version)? v?3(?: 0)?
Unlicense          unlicense           (?:the )?unlicense
UPL-1.0            universal,upl       universal permissive license(?: version| v)?(?: v?1 0)?|upl 1 0
Vim                vim                 vim license
W3C                w3c                 w3c software (?:notice and|and document) license
WTFPL              wtfpl,fuck          wtfpl(?: v?2)?|do what the fuck you want to public license
X11                x11                 x11 license
Zlib               zlib                zlib(?: libpng)? license
ZPL-2.1            zope                zope public license(?: version| v)?(?: 2 1)?
"""

# Label, keywords and a sentence that only this license's own text or notice holds.
SENTENCES = r"""
MIT                obtaining      permission is hereby granted free of charge to any person obtaining a copy of this software
X11                x              except as contained in this notice the name of the x consortium shall not be used
ISC                fee            permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted
BSD-2-Clause       redistribution redistribution and use in source and binary forms with or without modification are permitted
BSD-3-Clause       endorse        neither the names? of (?:\S+ ){1,30}may be used to endorse or promote products
BSD-4-Clause       advertising    all advertising materials mentioning features or use of this software must display the following acknowledg
Apache-2.0         compliance     you may not use this file except in compliance with the license
GPL-2.0-or-later   gnu            terms of the gnu general public license as published by the free software foundation either version 2 of the license or
GPL-3.0-or-later   gnu            terms of the gnu general public license as published by the free software foundation either version 3 of the license or
LGPL-2.1-or-later  gnu            terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or
LGPL-3.0-or-later  gnu            terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or
AGPL-3.0-or-later  gnu            terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or
GFDL-1.3-or-later  gnu            copy distribute and or modify this document under the terms of the gnu free documentation license version 1 3
MPL-2.0            mozilla        this source code form is subject to the terms of the mozilla public license v 2 0
EPL-2.0            eclipse        accompanying materials are made available under the terms of the eclipse public license 2 0
Zlib               misrepresented the origin of this software must not be misrepresented you must not claim that you wrote the original software
Unlicense          unencumbered   this is free and unencumbered software released into the public domain
CC0-1.0            waived         to the extent possible under law (?:\S+ ){1,30}has waived all copyright and related or neighboring rights
BSL-1.0            organization   permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
OFL-1.1            font           this font software is licensed under the sil open font license version 1 1
PostgreSQL         agreement      without a written agreement is hereby granted provided that the above copyright notice and this paragraph
BUSL-1.1           production     the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use
public-domain      domain         (?:released|placed|dedicated|put)(?: \S+){0,3} (?:into|in|to) the public domain
"""

# Notices that reserve rights.
NOTICES = r"""
all-rights-reserved  reserved      all rights reserved
no-reproduction      reproduced    no part of this (?:publication|book|document|work|website|article) may be reproduced
no-redistribution    redistributed may not be (?:copied|published|broadcast|rewritten|sold)(?: \S+){0,4} or redistributed
personal-use         personal      for (?:your )?personal (?:and|or )?(?: ?non ?commercial )?use only
"""

GNU = {"GPL": "general public license", "LGPL": "(?:lesser|library) general public license",
       "AGPL": "affero general public license", "GFDL": "free documentation license"}
GNU_VERSIONS = {"GPL": ["1.0", "2.0", "3.0"], "LGPL": ["2.0", "2.1", "3.0"], "AGPL": ["1.0", "3.0"], "GFDL": ["1.1", "1.2", "1.3"]}
CREATIVE_COMMONS = {"BY": "attribution", "BY-SA": "attribution share ?alike", "BY-NC": "attribution non ?commercial",
                    "BY-ND": "attribution no ?deriv(?:ative)?s?(?: works)?",
                    "BY-NC-SA": "attribution non ?commercial share ?alike",
                    "BY-NC-ND": "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"}
CREATIVE_COMMONS_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]
GRANT = r"(?:licen[cs]ed|released|distributed|available|published|covered|provided|shared)(?: \S+){0,2} (?:under|by)(?: the)?(?: terms of)?(?: the)?(?: an?)? "


def table(text: str) -> list[list[str]]:
    return [line.split(None, 2) for line in text.strip().splitlines()]


def words(license_id: str) -> str:
    return license_id.lower().replace("-", " ").replace(".", " ")


def names() -> list[tuple[str, list[str], str]]:
    """License id, keywords and name pattern of every license, the versioned families written out."""
    found = [(label, keywords.split(","), pattern) for label, keywords, pattern in table(NAMES)]
    for family, name in GNU.items():
        short = family.lower()
        for version in GNU_VERSIONS[family]:
            number = words(version).removesuffix(" 0") + ("(?: 0)?" if version.endswith(".0") else "")
            glued = f"{short}v{version[0]}"
            found.append((f"{family}-{version}", ["gnu", short, glued],
                          rf"(?:gnu {name}|gnu {short}|{short})(?: version| v)? v?{number}|{glued}" + number[1:]))
    for code, name in CREATIVE_COMMONS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            found.append((f"CC-{code}-{version}", ["cc", "creative"],
                          f"(?:cc|creative commons) (?:{words(code)}|{name})(?: license)?(?: version)? v?{words(version)}"))
        if code != "BY":
            found.append((f"CC-{code}", ["cc", "creative"], f"(?:cc|creative commons) (?:{words(code)}|{name})"))
    return found


def all_rules() -> list[Rule]:
    """Every rule. A license's own text outranks an SPDX tag, a grant, a bare name and a notice."""
    rules = [Rule(label, frozenset([keyword]), pattern, 1, 0.5, True) for label, keyword, pattern in table(FAMILIES)]
    rules += [Rule(label.lower(), frozenset([keyword]), pattern, 5, 1.0) for label, keyword, pattern in table(SENTENCES)]
    rules += [Rule(label, frozenset([keyword]), pattern, 1, 0.3) for label, keyword, pattern in table(NOTICES)]
    for label, keywords, pattern in names():
        own = label.lower()
        rules += [Rule(own, frozenset(["spdx"]), f"spdx license identifier {words(label)}(?: only| or later)?", 4, 1.0),
                  Rule(own, frozenset(keywords), f"{GRANT}(?:{pattern})", 3, 0.9),
                  Rule(own, frozenset(keywords), pattern, 2, 0.6)]
    return rules
