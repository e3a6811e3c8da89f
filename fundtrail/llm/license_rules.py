"""Signatures of software, content and data licences.

Patterns are Java regular expressions over normalized text: lower-case words, without punctuation, joined by single
spaces. For example, ``GPL-2.0-or-later`` becomes ``gpl 2 0 or later``. Each entry is a label, a keyword that occurs
as a whole word in every match, and the pattern. Within a list, an earlier entry wins a tie.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence detection rule.

    Matches with a higher `priority` suppress those with a lower one. `confidence`, from 0 to 1, is how strongly
    a match indicates that the licence applies to the text.
    """

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


_VERSION_PREFIX = "(?:version |ver |v ?)?"
_LICENSE = "licen[sc]e"
_SPDX = "spdx license identifier"
_LICENSED_UNDER = "(?:licen[sc]ed|released|distributed|published|available|provided) under (?:the terms of )?(?:the |an? )?"
_FSF = "as published by the free software foundation"
_OR_LATER = "(?:of the license )?or (?:at your option )?any later version"
_CC = "creative commons (?:licen[sc]e )?"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_CC_SITE = "creativecommons org"
_OSI_SITE = "opensource org licenses?"
_GNU_SITE = "gnu org (?:licenses|copyleft) (?:old licenses )?"

# Machine-readable tags in source files.
_SPDX_TAGS = [
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("afl", "spdx", f"{_SPDX} afl [123] [012]"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0(?: only| or later)?"),
    ("apache-1.1", "spdx", f"{_SPDX} apache 1 1"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0(?: with llvm exception)?"),
    ("artistic", "spdx", f"{_SPDX} artistic [12] 0(?: perl)?"),
    ("boost-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause(?: patent)?"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause(?: clear)?"),
    ("bsd-4-clause", "spdx", f"{_SPDX} bsd 4 clause"),
    ("busl-1.1", "spdx", f"{_SPDX} busl 1 1"),
    ("cc-by", "spdx", f"{_SPDX} cc by [1-4] [05]"),
    ("cc-by-nc", "spdx", f"{_SPDX} cc by nc [1-4] [05]"),
    ("cc-by-sa", "spdx", f"{_SPDX} cc by sa [1-4] [05]"),
    ("cc0", "spdx", f"{_SPDX} cc0 1 0"),
    ("cddl", "spdx", f"{_SPDX} cddl 1 [01]"),
    ("epl-1.0", "spdx", f"{_SPDX} epl 1 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("eupl", "spdx", f"{_SPDX} eupl 1 [012]"),
    ("gfdl", "spdx", f"{_SPDX} gfdl 1 [123](?: only| or later)?"),
    (
        "gpl-2.0",
        "spdx",
        f"{_SPDX} gpl 2 0(?: only| or later)?(?: with linux syscall note)?",
    ),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only| or later)?"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0(?: only| or later)?"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mpl-1.1", "spdx", f"{_SPDX} mpl 1 1"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("ms-pl", "spdx", f"{_SPDX} ms pl"),
    ("ofl", "spdx", f"{_SPDX} ofl 1 [01]"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("upl", "spdx", f"{_SPDX} upl 1 0"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
]

# Excerpts from licence texts and their standard headers.
_LICENSE_TEXTS = [
    (
        "agpl-3.0",
        "affero",
        f"gnu affero general public license {_FSF} (?:either )?version 3(?: {_OR_LATER})?",
    ),
    (
        "agpl-3.0",
        "remotely",
        "all users interacting with it remotely through a computer network",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    ("apache-2.0", "apache", "apache license version 2 0 january 2004"),
    (
        "apache-2.0",
        "compliance",
        "version 2 0 the license you may not use this file except in compliance",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor license",
    ),
    (
        "artistic",
        "artistic",
        "maintains some semblance of artistic control over the development of the package",
    ),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy (?:me|us) a beer in return",
    ),
    (
        "blueoak",
        "contributors",
        "to work with this software as possible while protecting contributors",
    ),
    (
        "boost-1.0",
        "accompanying",
        "obtaining a copy of the software and accompanying documentation covered by this",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "nor the names of (?:its|their) contributors may be used to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "busl-1.1",
        "licensor",
        "the licensor may make an additional use grant above permitting limited production use",
    ),
    (
        "cc0",
        "waived",
        "to the extent possible under law (?:[^ ]+ ){1,12}(?:has|have) waived all copyright",
    ),
    (
        "cc0",
        "affirmer",
        "affirmer hereby overtly fully permanently irrevocably and unconditionally waives",
    ),
    ("cddl", "cddl", "include this cddl header(?: notice)? in each file"),
    ("cecill", "cecill", "governed by the cecill (?:[bc] )?license under french law"),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
    (
        "elastic-2.0",
        "hosted",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "epl",
        "eclipse",
        "the accompanying program is provided under the terms of this eclipse public license",
    ),
    (
        "eupl",
        "eupl",
        "as soon they will be approved by the european commission subsequent versions of the eupl",
    ),
    (
        "fsfap",
        "royalty",
        "of this file with or without modification are permitted in any medium without royalty",
    ),
    (
        "fsful",
        "unlimited",
        "the free software foundation gives unlimited permission to copy",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "gpl-2.0",
        "foundation",
        f"gnu general public license {_FSF} (?:either )?version 2(?: {_OR_LATER})?",
    ),
    (
        "gpl-3.0",
        "foundation",
        f"gnu general public license {_FSF} (?:either )?version 3(?: {_OR_LATER})?",
    ),
    ("gpl-1.0", "1989", "gnu general public license version 1 february 1989"),
    ("gpl-2.0", "1991", "gnu general public license version 2 june 1991"),
    ("gpl-3.0", "2007", "gnu general public license version 3 29 june 2007"),
    (
        "gpl-classpath",
        "independent",
        "give you permission to link this library with independent modules to produce an",
    ),
    (
        "hpnd",
        "supporting",
        "both that copyright notice and this permission notice appear in supporting documentation",
    ),
    (
        "isc",
        "fee",
        "to use copy modify and(?: or)? distribute this software for any purpose with or without fee",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "lgpl-2.0",
        "library",
        f"gnu library general public license {_FSF} (?:either )?version 2(?: {_OR_LATER})?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"gnu lesser general public license {_FSF} (?:either )?version 2 1(?: {_OR_LATER})?",
    ),
    (
        "lgpl-3.0",
        "lesser",
        f"gnu lesser general public license {_FSF} (?:either )?version 3(?: {_OR_LATER})?",
    ),
    ("lppl", "lppl", "this work has the lppl maintenance status"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "mpl-1.1",
        "mozilla",
        "the contents of this file are subject to the mozilla public license version 1 1",
    ),
    (
        "mpl-2.0",
        "mozilla",
        "this source code form is subject to the terms of the mozilla public license(?: v 2 0)?",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("ncsa", "deal", "to deal with the software without restriction"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    (
        "postgresql",
        "agreement",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "proprietary",
        "unauthorized",
        "unauthorized copying of this file via any medium is strictly prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|work|document) may be reproduced",
    ),
    (
        "psf",
        "psf",
        "psf hereby grants licensee a nonexclusive royalty free world wide license",
    ),
    ("sqlite-blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "sspl",
        "service",
        "you must make the service source code available via network download",
    ),
    (
        "unicode",
        "unicode",
        "obtaining a copy of the unicode data files and any associated documentation",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("upl", "lrgrwrks", "listed in the lrgrwrks txt file"),
    (
        "w3c",
        "licensee",
        "by obtaining (?:using )?and or copying this work you the licensee agree",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
]

# Licence URLs.
_LICENSE_URLS = [
    ("agpl-3.0", "agpl", f"{_GNU_SITE}agpl(?: 3 0)?"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-2.0", "opensource", f"{_OSI_SITE} apache 2 0"),
    ("artistic", "perlfoundation", "perlfoundation org artistic license"),
    ("boost-1.0", "boost", "boost org license 1 0"),
    ("bsd-2-clause", "opensource", f"{_OSI_SITE} bsd 2 clause"),
    ("bsd-3-clause", "opensource", f"{_OSI_SITE} bsd 3 clause"),
    ("cc-by", "creativecommons", f"{_CC_SITE} licenses by [1-4] [015]"),
    ("cc-by-nc", "creativecommons", f"{_CC_SITE} licenses by nc [1-4] [015]"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_SITE} licenses by nc nd [1-4] [015]"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_SITE} licenses by nc sa [1-4] [015]"),
    ("cc-by-nd", "creativecommons", f"{_CC_SITE} licenses by nd [1-4] [015]"),
    ("cc-by-sa", "creativecommons", f"{_CC_SITE} licenses by sa [1-4] [015]"),
    ("cc0", "creativecommons", f"{_CC_SITE} publicdomain zero 1 0"),
    ("cecill", "cecill", "cecill info"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "fdl", f"{_GNU_SITE}fdl"),
    ("gpl-2.0", "gpl", f"{_GNU_SITE}gpl 2 0"),
    ("gpl-3.0", "gpl", f"{_GNU_SITE}gpl 3 0"),
    ("gpl", "gpl", f"{_GNU_SITE}gpl"),
    ("isc", "opensource", f"{_OSI_SITE} isc"),
    ("lgpl-2.1", "lgpl", f"{_GNU_SITE}lgpl 2 1"),
    ("lgpl-3.0", "lgpl", f"{_GNU_SITE}lgpl 3 0"),
    ("mit", "opensource", f"{_OSI_SITE} mit(?: license)?"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil", "scripts sil org ofl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("public-domain", "creativecommons", f"{_CC_SITE} publicdomain mark 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
]

# Licence notices, and licence names specific enough to count as a notice.
_NOTICES = [
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero (?:general public {_LICENSE}|gpl) {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-2.0",
        "apache",
        f"{_LICENSED_UNDER}apache {_VERSION_PREFIX}2(?: 0)?(?: {_LICENSE})?",
    ),
    ("artistic", "perl", "under the same terms as perl itself"),
    ("boost-1.0", "boost", f"{_LICENSED_UNDER}boost software license(?: version 1 0)?"),
    (
        "bsd-2-clause",
        "bsd",
        f"{_LICENSED_UNDER}(?:bsd 2 clause|(?:2|two) clause bsd|simplified bsd)(?: {_LICENSE})?",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"{_LICENSED_UNDER}(?:bsd 3 clause|(?:3 clause|three clause|new|modified) bsd)(?: {_LICENSE})?",
    ),
    ("bsd", "bsd", "use of this source code is governed by a bsd style license"),
    ("bsd", "bsd", f"{_LICENSED_UNDER}bsd(?: style)? {_LICENSE}"),
    ("cc-by-nc-nd", "commons", f"{_CC}attribution {_NC} {_ND}"),
    ("cc-by-nc-sa", "commons", f"{_CC}attribution {_NC} {_SA}"),
    ("cc-by-nc", "commons", f"{_CC}attribution {_NC}"),
    ("cc-by-nd", "commons", f"{_CC}attribution {_ND}"),
    ("cc-by-sa", "commons", f"{_CC}attribution {_SA}"),
    ("cc-by", "commons", f"{_CC}attribution"),
    ("cc-by-nc-nd", "cc", "cc by nc nd [1-4] [05]"),
    ("cc-by-nc-sa", "cc", "cc by nc sa [1-4] [05]"),
    ("cc-by-nc", "cc", "cc by nc [1-4] [05]"),
    ("cc-by-nd", "cc", "cc by nd [1-4] [05]"),
    ("cc-by-sa", "cc", "cc by sa [1-4] [05]"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc-by-nc", "namensnennung", f"(?:{_CC})?namensnennung nicht ?kommerziell"),
    (
        "cc-by-sa",
        "namensnennung",
        f"(?:{_CC})?namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by", "namensnennung", f"{_CC}namensnennung"),
    (
        "cc-by-nc",
        "commerciale",
        f"(?:{_CC})?attribution pas d[ ’]utilisation commerciale",
    ),
    ("cc-by-sa", "partage", f"(?:{_CC})?attribution partage dans les mêmes conditions"),
    ("cc-by-nc", "commons", f"{_CC}(?:atribución|reconocimiento) no ?comercial"),
    ("cc-by-sa", "commons", f"{_CC}(?:atribución|reconocimiento) compartir ?igual"),
    ("cc-by", "commons", f"{_CC}(?:atribución|reconocimiento)"),
    ("cc0", "cc0", "cc0 1 0(?: universal)?(?: public domain dedication)?"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("eupl", "eupl", f"{_LICENSED_UNDER}eupl(?: {_VERSION_PREFIX}1 [012])?"),
    (
        "gfdl",
        "documentation",
        f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 [123]",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"(?:gnu )?lesser general public {_LICENSE} (?:lgpl )?{_VERSION_PREFIX}2 1",
    ),
    (
        "lgpl-3.0",
        "lesser",
        f"(?:gnu )?lesser general public {_LICENSE} (?:lgpl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "lgpl-2.0",
        "library",
        f"(?:gnu )?library general public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "gpl-2.0",
        "general",
        f"(?:gnu )?general public {_LICENSE} (?:gpl )?{_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "gpl-3.0",
        "general",
        f"(?:gnu )?general public {_LICENSE} (?:gpl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("isc", "isc", f"{_LICENSED_UNDER}isc {_LICENSE}"),
    ("mit", "mit", f"{_LICENSED_UNDER}mit(?: expat| x11)?(?: {_LICENSE})?"),
    ("mit", "mit", "use of this source code is governed by an? mit style license"),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("mit", "licence", "sous (?:la )?licence mit"),
    ("mit", "licencia", "bajo (?:la )?licencia mit"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mulan", "mulan", f"{_LICENSED_UNDER}mulan psl(?: v[12])?"),
    ("ofl", "font", f"this font software is {_LICENSED_UNDER}sil open font license"),
    (
        "ogl-uk",
        "sector",
        f"contains public sector information {_LICENSED_UNDER}open government licence",
    ),
    (
        "proprietary",
        "confidential",
        "(?:proprietary and confidential|confidential and proprietary)",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "government",
        "work of the (?:united states|u s|us) government and is not subject to copyright",
    ),
]

# Bare licence names, which may only be passing mentions, and "all rights reserved" boilerplate.
_MENTIONS = [
    ("mit", "mit", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "general", "general public license"),
    ("0bsd", "bsd", "(?:zero clause bsd|bsd zero clause)"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("agpl", "affero", f"affero (?:general public {_LICENSE}|gpl)"),
    ("agpl-3.0", "agpl", f"agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    ("all-rights-reserved", "reservados", "todos los derechos reservados"),
    ("apache", "apache", f"apache (?:licence|lizenz|software {_LICENSE})"),
    ("apache-2.0", "apache", f"apache 2 0 {_LICENSE}d?"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    (
        "artistic",
        "artistic",
        f"(?:perl artistic {_LICENSE}|artistic {_LICENSE} {_VERSION_PREFIX}[12] 0)",
    ),
    ("beerware", "beer", f"beer ware {_LICENSE}"),
    ("blueoak", "oak", "blue oak model license"),
    ("boost-1.0", "boost", f"boost software {_LICENSE}"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: {_LICENSE})?",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd 3 clause|3 clause bsd|(?:new|revised|modified) bsd)(?: {_LICENSE})?",
    ),
    ("bsd", "bsd", f"bsd(?: style)? {_LICENSE}d?"),
    ("busl-1.1", "business", "business source license"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by", "cc", f"cc by {_LICENSE}"),
    ("cc0", "cc0", "cc0"),
    ("cc0", "commons", "creative commons zero"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("cdla", "agreement", "community data license agreement"),
    ("cpl", "common", f"common public (?:attribution )?{_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("elastic-2.0", "elastic", f"elastic license {_VERSION_PREFIX}2(?: 0)?"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("gfdl", "gnu", f"gnu (?:free documentation {_LICENSE}|fdl)"),
    ("gpl", "gnu", "gnu (?:gpl|general public licence)"),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-3.0", "gplv3", "gplv3"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("lgpl", "general", f"(?:lesser|library) general public {_LICENSE}"),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lgpl", f"lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("mit", "mit", "mit (?:licence|licen[sc]ed)"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("ofl", "font", f"open font {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("openrail", "openrail", "openrail"),
    ("osl", "software", f"open software {_LICENSE} {_VERSION_PREFIX}[123] [01]"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|shield|strict|small business|free trial) license",
    ),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf", "python", f"python software foundation {_LICENSE}"),
    ("sspl", "server", "server side public license"),
    ("unlicense", "unlicense", "the unlicense"),
    ("upl", "permissive", "universal permissive license"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", f"zlib(?: libpng)? {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
]

LICENSE_RULES = [
    LicenseRule(*signature, priority, confidence)
    for signatures, priority, confidence in [
        (_SPDX_TAGS, 4, 1.0),
        (_LICENSE_TEXTS, 3, 0.95),
        (_LICENSE_URLS, 2, 0.9),
        (_NOTICES, 1, 0.8),
        (_MENTIONS, 0, 0.5),
    ]
    for signature in signatures
]
