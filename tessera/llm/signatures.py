"""Signatures of licences, as regular expressions over lower-case words.

A text is compared as words of letters and digits joined by one space, so
``GPL-2.0`` reads ``gpl 2 0``.  Each line is ``label: expression``.  The first
word of an expression is plain: it is the keyword that must occur before the
expression is tried.  An expression covers ``LONGEST`` words at most.
"""

from __future__ import annotations

from typing import NamedTuple

LONGEST = 24

# Sentences of the licences themselves.
TEXTS = """
mit: permission is hereby granted free of charge to any person obtaining a copy
mit: substantial portions of the software the software is provided as is
isc: permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided
0bsd: permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the
hpnd: permission to use copy modify and distribute this software and its documentation for any purpose
bsd: redistribution and use in source and binary forms with or without modification are permitted
bsd: redistributions of source code must retain the above copyright notice
bsd: redistributions in binary form must reproduce the above copyright notice
bsd-3-clause: neither the name of(?: \\S+){1,8} nor the names of its contributors may be used to endorse
bsd-4-clause: all advertising materials mentioning features or use of this software must display
zlib: altered source versions must be plainly marked as such
zlib: origin of this software must not be misrepresented
gpl: gnu general public license for more details
gpl: free software you can redistribute it and or modify it under the terms of the gnu general public license
lgpl: free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
agpl: free software you can redistribute it and or modify it under the terms of the gnu affero general public license
gfdl: permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
apache-2.0: licensed under the apache license version 2 0 the license
apache-2.0: unless required by applicable law or agreed to in writing software distributed under the license
apache-1.1: products derived from this software may not be called apache
mpl-2.0: source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1: contents of this file are subject to the mozilla public license version 1 1
epl: accompanying materials are made available under the terms of the eclipse public license
cddl: contents of this file are subject to the terms of the common development and distribution license
unlicense: free and unencumbered software released into the public domain
wtfpl: everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed
bsl-1.0: permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
ofl-1.1: font software is licensed under the sil open font license version 1 1
artistic: copyright holder maintains some semblance of artistic control
cc0: person who associated a work with this deed has dedicated the work to the public domain
postgresql: permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
ncsa: redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimers
openssl: product includes software developed by the openssl project
php: product includes php software freely available from
beerware: long as you retain this notice you can do whatever you want with this stuff
unicode: permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
python-2.0: psf is making python available to licensee on an as is basis
json: software shall be used for good not evil
all-rights-reserved: all rights reserved no part of this (?:book|publication|document|work|site|article)
"""

# Names with a version or variant.
VERSIONS = """
gpl-1.0: gnu general public licen[cs]e (?:version|v) 1(?: 0)?
gpl-2.0: gnu general public licen[cs]e (?:version|v) 2(?: 0)?
gpl-2.0: gpl (?:version |v )?2(?: 0)?(?: only| or later)?
gpl-2.0: gplv2
gpl-3.0: gnu general public licen[cs]e (?:version|v) 3(?: 0)?
gpl-3.0: gpl (?:version |v )?3(?: 0)?(?: only| or later)?
gpl-3.0: gplv3
lgpl-2.0: gnu library general public licen[cs]e (?:version|v) 2(?: 0)?
lgpl-2.1: gnu lesser general public licen[cs]e (?:version|v) 2 1
lgpl-2.1: lgpl (?:version |v )?2 1(?: only| or later)?
lgpl-2.1: lgplv2 1
lgpl-3.0: gnu lesser general public licen[cs]e (?:version|v) 3(?: 0)?
lgpl-3.0: lgpl (?:version |v )?3(?: 0)?(?: only| or later)?
lgpl-3.0: lgplv3
agpl-3.0: gnu affero general public licen[cs]e (?:version|v) 3(?: 0)?
agpl-3.0: agpl (?:version |v )?3(?: 0)?(?: only| or later)?
agpl-3.0: agplv3
gfdl-1.2: gnu free documentation licen[cs]e (?:version|v) 1 2
gfdl-1.3: gnu free documentation licen[cs]e (?:version|v) 1 3
apache-1.0: apache (?:software )?licen[cs]e (?:version |v )?1 0
apache-1.1: apache (?:software )?licen[cs]e (?:version |v )?1 1
apache-2.0: apache (?:software )?licen[cs]e (?:version |v )?2(?: 0)?
apache-2.0: apache 2(?: 0)?(?: licen[cs]e)?
bsd-2-clause: bsd 2 clause(?: simplified)?(?: licen[cs]e)?
bsd-2-clause: 2 clause bsd(?: licen[cs]e)?
bsd-2-clause: simplified bsd licen[cs]e
bsd-2-clause: freebsd licen[cs]e
bsd-3-clause: bsd 3 clause(?: new| revised)?(?: licen[cs]e)?
bsd-3-clause: 3 clause bsd(?: licen[cs]e)?
bsd-3-clause: new bsd licen[cs]e
bsd-3-clause: modified bsd licen[cs]e
bsd-3-clause: revised bsd licen[cs]e
bsd-4-clause: bsd 4 clause(?: licen[cs]e)?
bsd-4-clause: original bsd licen[cs]e
0bsd: bsd zero clause licen[cs]e
0bsd: zero clause bsd(?: licen[cs]e)?
0bsd: 0bsd
mit-0: mit no attribution(?: licen[cs]e)?
mpl-1.0: mozilla public licen[cs]e (?:version |v )?1 0
mpl-1.1: mozilla public licen[cs]e (?:version |v )?1 1
mpl-2.0: mozilla public licen[cs]e (?:version |v )?2(?: 0)?
mpl-2.0: mpl (?:version |v )?2(?: 0)?
epl-1.0: eclipse public licen[cs]e (?:version |v )?1(?: 0)?
epl-1.0: epl (?:version |v )?1 0
epl-2.0: eclipse public licen[cs]e (?:version |v )?2(?: 0)?
epl-2.0: epl (?:version |v )?2 0
eupl-1.1: european union public licen[cs]e (?:version |v )?1 1
eupl-1.2: european union public licen[cs]e (?:version |v )?1 2
eupl-1.2: eupl (?:version |v )?1 2
cddl-1.0: common development and distribution licen[cs]e (?:version |v )?1 0
cddl-1.1: common development and distribution licen[cs]e (?:version |v )?1 1
artistic-1.0: artistic licen[cs]e (?:version |v )?1(?: 0)?
artistic-2.0: artistic licen[cs]e (?:version |v )?2(?: 0)?
bsl-1.0: boost software licen[cs]e (?:version |v )?1 0
busl-1.1: business source licen[cs]e (?:version |v )?1 1
ofl-1.1: sil open font licen[cs]e (?:version |v )?1 1
osl-3.0: open software licen[cs]e (?:version |v )?3 0
afl-3.0: academic free licen[cs]e (?:version |v )?3 0
cpl-1.0: common public licen[cs]e (?:version |v )?1 0
apsl-2.0: apple public source licen[cs]e (?:version |v )?2 0
cecill-2.1: cecill (?:version |v )?2 1
lppl-1.3: latex project public licen[cs]e (?:version |v )?1 3
odc-by: open data commons attribution licen[cs]e
odbl: open data commons open database licen[cs]e
pddl: open data commons public domain dedication(?: and)? licen[cs]e
cc0: creative commons (?:zero|cc0)(?: 1 0)?(?: universal)?
cc0: cc0(?: 1 0)?(?: universal)?
cc-by-nc-nd: creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [05])?
cc-by-nc-nd: cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa: creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?
cc-by-nc-sa: cc by nc sa(?: [1-4] [05])?
cc-by-nc: creative commons attribution non ?commercial(?: [1-4] [05])?
cc-by-nc: cc by nc(?: [1-4] [05])?
cc-by-nd: creative commons attribution no ?deriv(?:ative)?s(?: [1-4] [05])?
cc-by-nd: cc by nd(?: [1-4] [05])?
cc-by-sa: creative commons attribution share ?alike(?: [1-4] [05])?
cc-by-sa: cc by sa(?: [1-4] [05])?
cc-by: creative commons attribution(?: [1-4] [05])?(?: international| unported)?
cc-by: cc by [1-4] [05]
llama: llama [2-4](?: [0-9])? community licen[cs]e
openrail: creativeml open rail m
openrail: bigscience (?:open )?rail(?: m)?(?: licen[cs]e)?
"""

# Names alone.
NAMES = """
gpl: gnu general public license
apache: apache license
cc-by: cc by
mit: mit license
gpl: gnu general public licence
gpl: gnu gpl
gpl: gpl licen[cs]e
gpl: gpl licensed
lgpl: gnu (?:lesser|library) general public licen[cs]e
lgpl: lgpl
agpl: gnu affero general public licen[cs]e
agpl: affero general public licen[cs]e
agpl: agpl
gfdl: gnu free documentation licen[cs]e
gfdl: gfdl
apache: apache licence
apache: apache software licen[cs]e
apache: apache licensed
mit: mit licence
mit: mit licensed
mit: mit x11 licen[cs]e
mit: mit lizenz
mit: expat licen[cs]e
x11: x11 licen[cs]e
bsd: bsd licen[cs]e
bsd: bsd licensed
bsd: bsd style licen[cs]e
isc: isc licen[cs]e
ncsa: ncsa open source licen[cs]e
zlib: zlib(?: libpng)? licen[cs]e
libpng: libpng licen[cs]e
mpl: mozilla public licen[cs]e
epl: eclipse public licen[cs]e
eupl: european union public licen[cs]e
cddl: common development and distribution licen[cs]e
cddl: cddl
cpl: common public licen[cs]e
ipl: ibm public licen[cs]e
apsl: apple public source licen[cs]e
ms-pl: microsoft public licen[cs]e
ms-rl: microsoft reciprocal licen[cs]e
artistic: artistic licen[cs]e
perl: same terms as perl(?: itself)?
ruby: ruby licen[cs]e
python: python software foundation licen[cs]e
python: psf licen[cs]e
php: php licen[cs]e
openssl: openssl licen[cs]e
openldap: openldap public licen[cs]e
postgresql: postgresql licen[cs]e
bsl-1.0: boost software licen[cs]e
busl: business source licen[cs]e
sspl: server side public licen[cs]e
elastic: elastic licen[cs]e
commons-clause: commons clause
polyform: polyform (?:noncommercial|shield|strict|perimeter|small business) licen[cs]e
unlicense: unlicense
wtfpl: wtfpl
wtfpl: do what the fuck you want to public licen[cs]e
beerware: beerware(?: licen[cs]e)?
beerware: beer ware licen[cs]e
json: json licen[cs]e
ofl: sil open font licen[cs]e
ofl: open font licen[cs]e
osl: open software licen[cs]e
afl: academic free licen[cs]e
lppl: latex project public licen[cs]e
cecill: cecill(?: [abc])?(?: licen[cs]e)?
mulan: mulan (?:psl|permissive software licen[cs]e)
odbl: open database licen[cs]e
odbl: odbl
free-art: free art licen[cs]e
fair: fair licen[cs]e
vim: vim licen[cs]e
w3c: w3c software (?:notice and )?licen[cs]e
zope: zope public licen[cs]e
sleepycat: sleepycat licen[cs]e
qpl: q public licen[cs]e
nasa: nasa open source agreement
ogl-uk: open government licen[cs]e
etalab: licence ouverte
open-rail: openrail(?: m)?(?: licen[cs]e)?
gutenberg: project gutenberg licen[cs]e
creative-commons: creative commons licen[cs]e
creative-commons: creative commons lizenz
creative-commons: licencia creative commons
creative-commons: licence creative commons
"""

# Words that speak of rights without naming a licence.
MENTIONS = """
public-domain: public domain
public-domain: domaine public
public-domain: dominio público
public-domain: gemeinfrei
public-domain: gemeinfreie
all-rights-reserved: all rights reserved
all-rights-reserved: tous droits réservés
all-rights-reserved: todos los derechos reservados
all-rights-reserved: alle rechte vorbehalten
proprietary: proprietary licen[cs]e
proprietary: end user licen[cs]e agreement
proprietary: eula
open-source: open source licen[cs]e
open-source: osi approved
"""


class Signature(NamedTuple):
    order: int  # place in the list, earlier first
    level: int  # 1 is strongest; see LEVELS
    label: str
    keyword: str
    regex: str


# How sure a finding of each level makes a licence: a text, a version, a name, a mention.
LEVELS = {1: (TEXTS, 1.0), 2: (VERSIONS, 0.9), 3: (NAMES, 0.8), 4: (MENTIONS, 0.4)}


def signatures() -> list[Signature]:
    """All signatures in order of priority."""
    lines = [(level, line) for level, (block, _) in LEVELS.items() for line in block.strip().splitlines()]
    return [Signature(order, level, label, regex.split(" ")[0].split("(")[0], regex)
            for order, (level, line) in enumerate(lines) for label, regex in [line.split(": ", 1)]]
